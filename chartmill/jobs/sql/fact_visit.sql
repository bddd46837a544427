-- needs: valid_visits
SELECT * EXCLUDE (patient_id, born_at, patient_id_hash), patient_id_hash FROM valid_visits
