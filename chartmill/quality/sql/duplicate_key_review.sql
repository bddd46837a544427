-- needs: patients_quarantine, visits_quarantine, labs_quarantine
WITH repeated AS (
    SELECT 'patients' AS entity, patient_id AS record_id, '' AS test_name,
           ['date_of_birth', 'first_name', 'gender', 'last_name'] AS names,
           [date_of_birth::text, first_name, gender, last_name] AS cells
    FROM patients_quarantine
    WHERE quarantine_rule = 'DUPLICATE_RECORD'
    UNION ALL
    SELECT 'visits', visit_id, '',
           ['billable_amount', 'currency', 'follow_up_date', 'icd_code', 'location', 'patient_id',
            'provider_id', 'reason_for_visit', 'visit_date', 'visit_status'],
           [(billable_amount + 0)::text, currency, follow_up_date, icd_code, location, patient_id,
            provider_id, reason_for_visit, visit_date::text, visit_status]
    FROM visits_quarantine
    WHERE quarantine_rule = 'DUPLICATE_RECORD'
    UNION ALL
    SELECT 'labs', visit_id, test_name, ['test_value'], [test_value]
    FROM labs_quarantine
    WHERE quarantine_rule = 'DUPLICATE_RECORD'
)
SELECT entity, record_id, test_name, row_count, len(forms) AS variants,
       list_filter(names, lambda name, i:
           len(list_filter(forms, lambda form: form[i] IS DISTINCT FROM forms[1][i])) > 0
       ) AS differing_columns
FROM (
    SELECT entity, record_id, test_name, names, count(*) AS row_count, list(DISTINCT cells) AS forms
    FROM repeated
    GROUP BY ALL
)
