-- needs: judged_patients
SELECT patient_id, first_name, last_name, born_at::date AS date_of_birth, gender,
       failed AS quarantine_rule, 'ERROR' AS severity
FROM judged_patients
WHERE failed IS NOT NULL
