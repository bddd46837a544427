-- needs: filled_sheet_rows
SELECT delivery_id, sheet_name, row_no,
       CASE WHEN found IS NULL OR header IS NULL THEN 'BROKEN'
            WHEN len(found) < len(header) THEN 'SHORT'
            WHEN len(found) > len(header) THEN 'LONG' ELSE 'OK' END AS status,
       IF(found IS NULL, NULL, list_transform(header, lambda name, i: found[i])) AS field_values
FROM filled_sheet_rows
WHERE embedded_csv AND NOT is_header
