-- needs: filled_sheet_rows
SELECT delivery_id, sheet_name, column_no::int AS column_no, lower($strip(name)) AS column_name
FROM (
    SELECT delivery_id, sheet_name, unnest(header) AS name,
           generate_subscripts(header, 1) AS column_no
    FROM filled_sheet_rows
    WHERE is_header
)
WHERE $strip(name) != ''
