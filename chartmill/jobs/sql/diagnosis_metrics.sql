-- needs: fact_visit
SELECT icd_code, count(*) AS diagnosis_count FROM fact_visit GROUP BY ALL
