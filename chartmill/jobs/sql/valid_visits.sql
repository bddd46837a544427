-- needs: judged_visits
SELECT * EXCLUDE (failed, normal_code) REPLACE (normal_code AS icd_code)
FROM judged_visits
WHERE failed IS NULL OR failed = 'INVALID_ICD_CODE'
