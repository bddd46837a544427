SELECT patient_id, $title(first_name) AS first_name, $title(last_name) AS last_name, born_at, gender
FROM (
    SELECT * REPLACE ($strip(first_name) AS first_name, $strip(last_name) AS last_name)
    FROM (
        SELECT $present(patient_id) AS patient_id, $present(first_name) AS first_name,
               $present(last_name) AS last_name, $moment(date_of_birth) AS born_at,
               $present(gender) AS gender
        FROM raw_patients
    )
)
