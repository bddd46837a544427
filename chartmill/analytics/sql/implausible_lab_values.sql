-- needs: fact_lab
SELECT *, median(result_value) OVER (PARTITION BY test_name) AS median_value,
       result_value / median_value AS ratio
FROM (SELECT visit_id, test_name, $number(test_value) AS result_value FROM fact_lab)
QUALIFY median_value > 0 AND (ratio > 20 OR ratio < 1 / 20)
