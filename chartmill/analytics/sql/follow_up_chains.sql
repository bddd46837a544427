-- needs: follow_up_adherence, completed_visits
WITH RECURSIVE paths AS (
    SELECT visit_id, follow_up_visit_id AS last_visit_id, 1 AS hops
    FROM follow_up_adherence
    WHERE outcome = 'KEPT'
    UNION ALL
    SELECT p.visit_id, f.follow_up_visit_id, hops + 1
    FROM paths p JOIN follow_up_adherence f ON f.visit_id = p.last_visit_id AND f.outcome = 'KEPT'
)
SELECT p.*, (z.visit_day - a.visit_day)::int AS span_days, coalesce(f.outcome, 'CLOSED') AS ending
FROM paths p
JOIN completed_visits a ON a.visit_id = p.visit_id
JOIN completed_visits z ON z.visit_id = p.last_visit_id
LEFT JOIN follow_up_adherence f ON f.visit_id = p.last_visit_id
WHERE f.outcome IS DISTINCT FROM 'KEPT'
