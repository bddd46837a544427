-- needs: valid_visits, patient_history_merge
SELECT visit_id, visit_date, h.patient_id_hash, effective_from, last_name, date_of_birth, gender,
       is_current
FROM valid_visits v
ASOF LEFT JOIN patient_history_merge h
     ON sha256(v.patient_id) = h.patient_id_hash AND v.visit_date::date >= h.effective_from
