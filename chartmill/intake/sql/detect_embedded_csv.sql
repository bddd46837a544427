SELECT delivery_id, sheet_name, max(row_width)::int AS width,
       max(row_width) = 1 AND count(*) FILTER (contains(cells[1], ',')) > 0 AS embedded_csv
FROM (
    SELECT *, coalesce(list_max(list_transform(cells, lambda c, i: IF(c != '', i, 0))), 0)
              AS row_width
    FROM sheet_rows
)
GROUP BY ALL
