-- needs: detect_embedded_csv
SELECT *, row_no = min(row_no) OVER sheet AS is_header, first_value(found) OVER sheet AS header
FROM (
    SELECT delivery_id, sheet_name, row_no, embedded_csv,
           IF(embedded_csv, $csv(cells[1]), cells) AS found
    FROM sheet_rows JOIN detect_embedded_csv USING (delivery_id, sheet_name)
    WHERE len(list_filter(cells, lambda c: c != '')) > 0
)
WINDOW sheet AS (PARTITION BY delivery_id, sheet_name ORDER BY row_no)
