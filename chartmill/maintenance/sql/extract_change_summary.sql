-- needs: valid_extract_rows, patient_history_merge
SELECT extract_date, count(*) FILTER (kind = 'row') AS row_count,
       count(*) FILTER (kind = 'first') AS new_rows,
       count(*) FILTER (kind = 'version') - new_rows AS changed_rows,
       count(*) FILTER (kind = 'valid') - new_rows - changed_rows AS resent_rows,
       row_count - count(*) FILTER (kind = 'valid') AS quarantined_rows
FROM (
    SELECT extract_date, 'row' AS kind FROM patient_extracts
    UNION ALL SELECT extract_date, 'valid' FROM valid_extract_rows
    UNION ALL SELECT effective_from, 'version' FROM patient_history_merge
    UNION ALL
    SELECT min(effective_from), 'first' FROM patient_history_merge GROUP BY patient_id_hash
)
GROUP BY extract_date
