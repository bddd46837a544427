-- needs: clean_visits
SELECT location, visit_day, count(*) AS visits,
       count(*) FILTER (first_at::date - visit_day > 3) AS late_visits,
       max(last_at) AS last_received_at
FROM (
    SELECT location, visit_date::date AS visit_day, visit_id, min(received_at) AS first_at,
           max(received_at) AS last_at
    FROM clean_visits
    WHERE visit_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
