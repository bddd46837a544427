-- needs: standardized_patients
SELECT patient_id, first_name, last_name, born_at::date AS date_of_birth, gender
FROM standardized_patients
