-- needs: fact_visit, fact_lab
WITH weekly AS (
    SELECT test_name, date_trunc('week', visit_date)::date AS week_start, count(*) AS results,
           count(*) FILTER ($code(test_value) = 'POSITIVE') AS positives
    FROM fact_lab JOIN fact_visit USING (visit_id)
    WHERE $code(test_value) IN ('POSITIVE', 'NEGATIVE')
    GROUP BY ALL
)
SELECT w.*, w.positives / w.results AS positivity, p.positives / p.results AS previous_positivity
FROM weekly w LEFT JOIN weekly p ON w.test_name = p.test_name AND w.week_start - 7 = p.week_start
