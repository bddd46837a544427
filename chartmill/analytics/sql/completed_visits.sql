-- needs: fact_visit
SELECT *, visit_date::date AS visit_day
FROM fact_visit
WHERE patient_id_hash IS NOT NULL AND $code(visit_status) = 'COMPLETED'
