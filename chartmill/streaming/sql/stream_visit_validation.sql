-- needs: judged_visits
SELECT visit_id, received_at, coalesce(failed, 'PASSED') AS outcome,
       IF(outcome IN ('PASSED', 'INVALID_ICD_CODE'), patient_id_hash, NULL) AS patient_id_hash
FROM judged_visits
