-- needs: fact_lab, valid_visits, valid_patients
SELECT visit_id, test_name, test_value, patient_id, first_name, last_name
FROM fact_lab JOIN valid_visits USING (visit_id) LEFT JOIN valid_patients USING (patient_id)
