-- needs: valid_extract_rows
SELECT * EXCLUDE (extract_date), extract_date AS effective_from,
       coalesce(lead(extract_date) OVER versions, DATE '2262-04-11') AS effective_to,
       lead(extract_date) OVER versions IS NULL AS is_current
FROM (
    SELECT *
    FROM valid_extract_rows
    QUALIFY [first_name, last_name, date_of_birth::text, gender] IS DISTINCT FROM
            lag([first_name, last_name, date_of_birth::text, gender])
            OVER (PARTITION BY patient_id_hash ORDER BY extract_date)
)
WINDOW versions AS (PARTITION BY patient_id_hash ORDER BY extract_date)
