-- needs: dim_patient, fact_visit, labs_per_visit
SELECT patient_id_hash, count(visit_id) AS visits, count(DISTINCT provider_id) AS providers,
       count(DISTINCT icd_code) FILTER (icd_valid_flag) AS diagnoses,
       coalesce(sum(lab_count), 0)::bigint AS labs, min(visit_date) AS first_visit_at,
       max(visit_date) AS last_visit_at,
       first(provider_id ORDER BY seen DESC, provider_id) AS main_provider_id,
       first(icd_code ORDER BY visit_date DESC, visit_id DESC) AS last_icd_code
FROM dim_patient
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY patient_id_hash, provider_id) AS seen
    FROM fact_visit JOIN labs_per_visit USING (visit_id)
) USING (patient_id_hash)
GROUP BY ALL
