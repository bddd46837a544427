-- needs: judged_visits
SELECT * EXCLUDE (normal_code, born_at, patient_id_hash, icd_valid_flag, failed)
         REPLACE (IF(failed = 'INVALID_ICD_CODE', normal_code, icd_code) AS icd_code),
       IF(failed = 'VISIT_BEFORE_DOB', born_at::date, NULL) AS date_of_birth,
       failed AS quarantine_rule, IF(failed = 'INVALID_ICD_CODE', 'WARN', 'ERROR') AS severity
FROM judged_visits
WHERE failed IS NOT NULL
