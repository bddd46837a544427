SELECT entity, column_name,
       regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '\pL+', 'a', 'g') AS shape,
       count(*) AS row_count, count($moment(cell)) AS parsed_rows
FROM (
    SELECT 'patients', 'date_of_birth', date_of_birth FROM raw_patients
    UNION ALL SELECT 'visits', 'visit_date', visit_date FROM raw_visits
    UNION ALL SELECT 'visits', 'follow_up_date', follow_up_date FROM raw_visits
) cells(entity, column_name, cell)
WHERE $present(cell) IS NOT NULL
GROUP BY ALL
