-- needs: valid_visits, patients_quarantine, standard_rules
SELECT visit_id, patient_id, coalesce(cause, 'UNKNOWN_PATIENT') AS cause,
       coalesce(patient_rows, 0) AS patient_rows
FROM valid_visits
LEFT JOIN (
    SELECT patient_id, arg_max(rule, rule_no) AS cause, count(*) AS patient_rows
    FROM patients_quarantine JOIN standard_rules ON entity = 'patients' AND rule = quarantine_rule
    GROUP BY ALL
) USING (patient_id)
WHERE patient_id_hash IS NULL
