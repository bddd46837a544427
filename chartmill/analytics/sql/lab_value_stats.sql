-- needs: fact_lab, dim_patient
SELECT test_name, gender, count(*) AS results, count(amount) AS numeric_results,
       min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value,
       median(amount) AS median_value, stddev_samp(amount) AS stddev_value
FROM (
    SELECT test_name, $code(gender) AS gender, $number(test_value) AS amount
    FROM fact_lab LEFT JOIN dim_patient USING (patient_id_hash)
)
GROUP BY ALL
