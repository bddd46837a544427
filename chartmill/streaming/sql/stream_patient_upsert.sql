-- needs: valid_extract_rows
SELECT *
FROM valid_extract_rows
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY patient_id_hash)
