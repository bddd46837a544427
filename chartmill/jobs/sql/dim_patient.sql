-- needs: valid_patients
SELECT patient_id_hash, nullif(first_name[1], '') || '*****' AS first_name,
       nullif(last_name[1], '') || '*****' AS last_name, born_at::date AS date_of_birth, gender,
       DATE '2026-01-05' AS effective_from, DATE '2262-04-11' AS effective_to, true AS is_current
FROM valid_patients
