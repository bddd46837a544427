SELECT *
FROM (VALUES
    ('patients', 'Patient Data',
     ['patient_id', 'first_name', 'last_name', 'date_of_birth', 'gender']),
    ('visits', 'Visit Data', ['visit_id', 'patient_id', 'provider_id', 'visit_date', 'icd_code']),
    ('labs', 'Lab Results', ['visit_id', 'test_name', 'test_value']),
    ('icd', 'Icd_reference',
     ['code', 'icd', 'icd_code', 'icd10', 'diagnosis_code', 'diag_code', 'diagnosis'])
) sheets(entity, sheet, wanted)
