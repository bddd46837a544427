-- needs: fact_visit, fact_lab, dim_patient, code_details
SELECT visit_id, provider_id, visit_date, icd_code, v.patient_id_hash, $code(gender) AS gender,
       (year(visit_date) - year(date_of_birth)
        - (strftime(visit_date, '%m%d') < strftime(date_of_birth, '%m%d'))::int)::int AS age_years,
       icd_description, chapter, count(test_name) AS lab_count,
       max(test_value) FILTER (test_name = 'GLUCOSE') AS glucose,
       max(test_value) FILTER (test_name = 'SODIUM') AS sodium,
       max(test_value) FILTER (test_name = 'FLU A') AS flu_a
FROM fact_visit v
LEFT JOIN dim_patient USING (patient_id_hash)
LEFT JOIN code_details USING (icd_code)
LEFT JOIN fact_lab USING (visit_id)
GROUP BY ALL
