-- needs: filled_sheet_rows, sheet_columns
SELECT delivery_id, sheet_name, column_no, column_name, count(cell) AS present,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?\d{1,15}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?\d{1,15}(\.\d{1,15})?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT *, IF(is_header, NULL, $present(found[column_no])) AS cell
    FROM sheet_columns JOIN filled_sheet_rows USING (delivery_id, sheet_name)
)
GROUP BY ALL
