-- needs: fact_lab, fact_visit
SELECT *, result_value > 0 AND previous_value > 0
          AND (result_value > 2 * previous_value OR previous_value > 2 * result_value) AS jump
FROM (
    SELECT visit_id, test_name, l.patient_id_hash, result_value,
           lag(result_value) OVER course AS previous_value,
           (visit_date::date - lag(visit_date::date) OVER course)::int AS days_between
    FROM (SELECT *, $number(test_value) AS result_value FROM fact_lab) l
    JOIN fact_visit USING (visit_id)
    WHERE l.patient_id_hash IS NOT NULL AND result_value IS NOT NULL
    WINDOW course AS (PARTITION BY l.patient_id_hash, test_name ORDER BY visit_date, visit_id)
)
WHERE previous_value IS NOT NULL
