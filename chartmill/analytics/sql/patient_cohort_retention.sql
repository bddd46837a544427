-- needs: completed_visits
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_quarter) AS cohort_size
    FROM (
        SELECT patient_id_hash, date_trunc('quarter', min(visit_date))::date AS cohort_quarter
        FROM completed_visits
        GROUP BY ALL
    )
)
SELECT cohort_quarter, (datediff('month', cohort_quarter, visit_day) // 3)::int AS quarters_later,
       count(DISTINCT patient_id_hash) AS active_patients, cohort_size,
       count(DISTINCT patient_id_hash) / cohort_size AS retention
FROM completed_visits JOIN cohorts USING (patient_id_hash)
GROUP BY cohort_quarter, quarters_later, cohort_size
