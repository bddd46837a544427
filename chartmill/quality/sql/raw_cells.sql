SELECT 'raw_patients' AS table_name, column_name, cell
FROM raw_patients UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'raw_visits', column_name, cell
FROM raw_visits UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (received_at)))
UNION ALL
SELECT 'raw_labs', column_name, cell
FROM raw_labs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (received_at)))
