-- needs: standardized_patients, judged_visits, clean_labs, valid_visits
SELECT entity, IF(failed = '', 'NONE', failed) AS failed_rules, count(*) AS row_count
FROM (
    SELECT 'patients' AS entity, concat_ws('+',
        IF(patient_id IS NULL OR first_name IS NULL OR last_name IS NULL OR born_at IS NULL,
           'NULL_VIOLATION', NULL),
        IF(count(patient_id) OVER (PARTITION BY patient_id) > 1, 'DUPLICATE_RECORD', NULL),
        IF(born_at > TIMESTAMP '2026-01-05', 'DOB_IN_FUTURE', NULL)) AS failed
    FROM standardized_patients
    UNION ALL
    SELECT 'visits', concat_ws('+',
        IF(failed = 'NULL_VIOLATION', failed, NULL),
        IF(count(visit_id) OVER (PARTITION BY visit_id) > 1, 'DUPLICATE_RECORD', NULL),
        IF(visit_date < born_at, 'VISIT_BEFORE_DOB', NULL),
        IF(icd_valid_flag, NULL, 'INVALID_ICD_CODE'))
    FROM judged_visits
    UNION ALL
    SELECT 'labs', concat_ws('+',
        IF(visit_id IS NULL OR test_name IS NULL OR test_value IS NULL, 'NULL_VIOLATION', NULL),
        IF(count(visit_id || test_name) OVER (PARTITION BY visit_id, test_name) > 1,
           'DUPLICATE_RECORD', NULL),
        IF(visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM valid_visits),
           'ORPHAN_VISIT_ID', NULL))
    FROM clean_labs
)
GROUP BY ALL
