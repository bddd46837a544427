-- needs: fact_visit, labs_per_visit
SELECT provider_id, visit_month, count(*) AS visits, count(DISTINCT patient_id_hash) AS patients,
       count(*) FILTER (status = 'COMPLETED') / count(*) AS completed_rate,
       count(*) FILTER (status IN ('CANCELLED', 'NO SHOW')) / count(*) AS missed_rate,
       count(*) FILTER (NOT icd_valid_flag) / count(*) AS invalid_code_rate,
       avg(lab_count) AS labs_per_visit,
       rank() OVER (PARTITION BY visit_month ORDER BY count(*) DESC) AS volume_rank
FROM (
    SELECT *, date_trunc('month', visit_date)::date AS visit_month, $code(visit_status) AS status
    FROM fact_visit JOIN labs_per_visit USING (visit_id)
)
GROUP BY provider_id, visit_month
