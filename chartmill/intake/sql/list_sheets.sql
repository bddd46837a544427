-- needs: required_sheets
SELECT d.delivery_id, entity,
       coalesce(list_sort(list_distinct(list(sheet_name))), []) AS sheet_names,
       count(sheet_name) > 0 AS found,
       count(*) FILTER (len(list_filter(cells, lambda c: c != '')) > 0) AS filled_rows
FROM (
    SELECT delivery_id, unnest(['patients', 'visits', 'labs', 'icd']) AS entity
    FROM (SELECT DISTINCT delivery_id FROM sheet_rows)
) d
JOIN required_sheets USING (entity)
LEFT JOIN sheet_rows r ON r.delivery_id = d.delivery_id AND $strip(r.sheet_name) = sheet
GROUP BY ALL
