-- needs: judged_patients
SELECT * EXCLUDE (failed), sha256(patient_id) AS patient_id_hash
FROM judged_patients
WHERE failed IS NULL
