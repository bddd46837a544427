-- needs: labs_quarantine, visit_corrections_upsert
SELECT * REPLACE (IF(outcome = 'RELEASED', patient_id_hash, NULL) AS patient_id_hash)
FROM (
    SELECT l.*,
           CASE WHEN l.visit_id IS NULL OR test_name IS NULL OR test_value IS NULL
                THEN 'NULL_VIOLATION'
                WHEN count(test_value) OVER (PARTITION BY l.visit_id, test_name) > 1
                THEN 'DUPLICATE_RECORD'
                WHEN v.visit_id IS NULL THEN 'ORPHAN_VISIT_ID' ELSE 'RELEASED' END AS outcome,
           v.patient_id_hash
    FROM (
        SELECT visit_id, test_name, test_value, min(received_at) AS received_at,
               count(*) AS source_rows
        FROM labs_quarantine
        GROUP BY ALL
    ) l
    LEFT JOIN visit_corrections_upsert v ON l.visit_id = v.visit_id
)
