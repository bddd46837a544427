-- needs: dim_patient
WITH patients AS (
    SELECT patient_id_hash, $code(gender) AS gender, date_of_birth AS born_day,
           date_trunc('month', born_day)::date AS born_month,
           make_date(year(born_day), 1, 1) AS born_year,
           make_date(greatest(year(born_day) // 10 * 10, 1), 1, 1) AS born_decade
    FROM dim_patient
), days AS (
    SELECT *, count(*) OVER (PARTITION BY gender, born_day) AS size FROM patients
), months AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY gender, born_month) AS size)
    FROM days WHERE size < 5
), years AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY gender, born_year) AS size)
    FROM months WHERE size < 5
), decades AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY gender, born_decade) AS size)
    FROM years WHERE size < 5
)
SELECT patient_id_hash, 'day' AS birth_precision, born_day AS born_from, gender, size AS group_size
FROM days WHERE size >= 5
UNION ALL SELECT patient_id_hash, 'month', born_month, gender, size FROM months WHERE size >= 5
UNION ALL SELECT patient_id_hash, 'year', born_year, gender, size FROM years WHERE size >= 5
UNION ALL SELECT patient_id_hash, 'decade', born_decade, gender, size FROM decades WHERE size >= 5
UNION ALL SELECT patient_id_hash, NULL, NULL, NULL, NULL FROM decades WHERE size < 5
