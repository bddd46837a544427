-- needs: detect_embedded_csv, sheet_columns, required_sheets
SELECT delivery_id, sheet_name, entity, column_names,
       list_sort(list_distinct(
           list_filter(column_names, lambda name, i: list_position(column_names, name) < i)
       )) AS clashing,
       CASE WHEN entity != 'icd' THEN list_filter(wanted, lambda name: name NOT IN column_names)
            WHEN list_has_any(wanted, column_names) THEN [] ELSE ['code'] END AS absent
FROM (
    SELECT delivery_id, sheet_name,
           coalesce(list(column_name ORDER BY column_no) FILTER (column_no > 0), []) AS column_names
    FROM detect_embedded_csv LEFT JOIN sheet_columns USING (delivery_id, sheet_name)
    GROUP BY ALL
)
JOIN required_sheets ON $strip(sheet_name) = sheet
