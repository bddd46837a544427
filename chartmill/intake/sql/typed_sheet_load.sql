-- needs: filled_sheet_rows, infer_column_types
SELECT * EXCLUDE (cell), IF(value_type = 'bigint', cell, NULL)::bigint AS bigint_value,
       IF(value_type = 'double', cell, NULL)::double AS double_value,
       IF(value_type = 'string', cell, NULL) AS string_value
FROM (
    SELECT delivery_id, sheet_name, row_no, column_no, column_name,
           IF(column_name IN ('patient_id', 'visit_id', 'provider_id'), 'string', inferred_type)
           AS value_type,
           $present(found[column_no]) AS cell
    FROM infer_column_types JOIN filled_sheet_rows USING (delivery_id, sheet_name)
    WHERE NOT is_header
)
WHERE cell IS NOT NULL
