-- needs: clean_visits, valid_patients, dim_icd
SELECT * EXCLUDE (complete),
       CASE WHEN NOT complete THEN 'NULL_VIOLATION'
            WHEN count(*) OVER (PARTITION BY visit_id, complete) > 1 THEN 'DUPLICATE_RECORD'
            WHEN visit_date < born_at THEN 'VISIT_BEFORE_DOB'
            WHEN NOT icd_valid_flag THEN 'INVALID_ICD_CODE' END AS failed
FROM (
    SELECT v.*, p.born_at, p.patient_id_hash,
           coalesce(normal_code IN (SELECT icd_code FROM dim_icd), false) AS icd_valid_flag,
           visit_id IS NOT NULL AND v.patient_id IS NOT NULL AND provider_id IS NOT NULL
           AND visit_date IS NOT NULL AS complete
    FROM clean_visits v LEFT JOIN valid_patients p ON v.patient_id = p.patient_id
)
