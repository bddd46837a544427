-- needs: clean_visits
WITH complete AS (
    SELECT * FROM clean_visits WHERE visit_id IS NOT NULL AND visit_date IS NOT NULL
), past AS (
    SELECT *, count(*) OVER (PARTITION BY patient_id, provider_id, visit_date) AS bookings
    FROM complete
    WHERE visit_date <= TIMESTAMP '2026-01-05'
)
SELECT visit_id, received_at, 'NULL_VIOLATION' AS quarantine_rule, 'ERROR' AS severity
FROM clean_visits
WHERE visit_id IS NULL OR visit_date IS NULL
UNION ALL
SELECT visit_id, received_at, 'NEGATIVE_AMOUNT', 'WARN' FROM complete WHERE billable_amount < 0
UNION ALL
SELECT visit_id, received_at, 'VISIT_IN_FUTURE', 'ERROR'
FROM complete
WHERE visit_date > TIMESTAMP '2026-01-05'
UNION ALL
SELECT visit_id, received_at, 'DOUBLE_BOOKING', 'ERROR' FROM past WHERE bookings > 1
UNION ALL
SELECT visit_id, received_at, 'FOLLOW_UP_BEFORE_VISIT', 'WARN'
FROM past
WHERE bookings = 1 AND ($moment(follow_up_date))::date < visit_date::date
