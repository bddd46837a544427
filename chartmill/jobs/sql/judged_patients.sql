-- needs: standardized_patients
SELECT * EXCLUDE (complete),
       CASE WHEN NOT complete THEN 'NULL_VIOLATION'
            WHEN count(*) OVER (PARTITION BY patient_id, complete) > 1 THEN 'DUPLICATE_RECORD'
            WHEN born_at > TIMESTAMP '2026-01-05' THEN 'DOB_IN_FUTURE' END AS failed
FROM (
    SELECT *, patient_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
              AND born_at IS NOT NULL AS complete
    FROM standardized_patients
)
