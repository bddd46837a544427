SELECT sha256(patient_id) AS patient_id_hash,
       nullif(left($title(first_name), 1), '') || '*****' AS first_name,
       nullif(left($title(last_name), 1), '') || '*****' AS last_name,
       born_at::date AS date_of_birth, gender, extract_date
FROM (
    SELECT patient_id, $strip(first_name) AS first_name, $strip(last_name) AS last_name,
           $moment(date_of_birth) AS born_at, $present(gender) AS gender, extract_date
    FROM patient_extracts e
    WHERE $present(e.patient_id) IS NOT NULL AND $present(e.first_name) IS NOT NULL
      AND $present(e.last_name) IS NOT NULL AND born_at IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY patient_id, extract_date) = 1
)
WHERE born_at <= extract_date::timestamp
