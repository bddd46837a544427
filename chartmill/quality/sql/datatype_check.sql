SELECT entity, $present(id) AS record_id, column_name, expected_type, raw_value
FROM (
    SELECT 'patients', patient_id, 'date_of_birth', 'date', date_of_birth FROM raw_patients
    UNION ALL SELECT 'visits', visit_id, 'visit_date', 'date', visit_date FROM raw_visits
    UNION ALL SELECT 'visits', visit_id, 'follow_up_date', 'date', follow_up_date FROM raw_visits
    UNION ALL
    SELECT 'visits', visit_id, 'billable_amount', 'number', billable_amount FROM raw_visits
) cells(entity, id, column_name, expected_type, raw_value)
WHERE $present(raw_value) IS NOT NULL
  AND IF(expected_type = 'date', $moment(raw_value) IS NULL, $number(raw_value) IS NULL)
