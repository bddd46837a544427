-- needs: fact_visit
WITH daily AS (
    SELECT location, visit_date::date AS visit_day, count(*) AS visits,
           count(DISTINCT provider_id) AS providers
    FROM fact_visit
    GROUP BY ALL
)
SELECT d.*, sum(IF(d.visit_day - e.visit_day < 7, e.visits, 0)) / 7 AS mean_7d,
       sum(IF(d.visit_day - e.visit_day = 364, e.visits, 0))::bigint AS visits_year_before
FROM daily d
JOIN daily e ON d.location IS NOT DISTINCT FROM e.location
            AND d.visit_day - e.visit_day BETWEEN 0 AND 364
GROUP BY ALL
