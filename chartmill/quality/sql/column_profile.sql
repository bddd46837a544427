-- needs: raw_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
       count(cell) - count(present) AS token_rows,
       count(*) FILTER ($strip(present) != present) AS padded_rows,
       count(DISTINCT present) AS distinct_values,
       count(DISTINCT $code(present)) AS distinct_normalised,
       max(length(present))::int AS max_length
FROM (SELECT *, $present(cell) AS present FROM raw_cells)
GROUP BY ALL
