-- needs: clean_labs, valid_visits
SELECT * EXCLUDE (complete, has_visit),
       CASE WHEN NOT complete THEN 'NULL_VIOLATION'
            WHEN count(*) OVER (PARTITION BY visit_id, test_name, complete) > 1
            THEN 'DUPLICATE_RECORD'
            WHEN NOT has_visit THEN 'ORPHAN_VISIT_ID' END AS failed
FROM (
    SELECT l.*, v.patient_id_hash, v.visit_id IS NOT NULL AS has_visit,
           l.visit_id IS NOT NULL AND test_name IS NOT NULL AND test_value IS NOT NULL AS complete
    FROM clean_labs l LEFT JOIN valid_visits v ON l.visit_id = v.visit_id
)
