-- needs: filled_sheet_rows, sheet_columns, required_sheets
WITH sources AS (
    SELECT delivery_id, sheet_name, column_name AS source_column, column_no AS code_at
    FROM sheet_columns JOIN required_sheets ON $strip(sheet_name) = sheet
    WHERE entity = 'icd' AND column_name IN wanted
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, sheet_name ORDER BY list_position(wanted, column_name), column_no
    ) = 1
), descriptions AS (
    SELECT delivery_id, sheet_name, min(column_no) AS description_at
    FROM sheet_columns
    WHERE column_name = 'description'
    GROUP BY ALL
)
SELECT delivery_id, sheet_name, row_no, source_column, $code(code) AS icd_code, icd_description
FROM (
    SELECT *, $present(found[code_at]) AS code, $present(found[description_at]) AS icd_description
    FROM filled_sheet_rows
    JOIN sources USING (delivery_id, sheet_name)
    LEFT JOIN descriptions USING (delivery_id, sheet_name)
    WHERE NOT is_header AND found IS NOT NULL
)
