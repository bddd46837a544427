-- needs: fact_visit, fact_lab
SELECT visit_id, count(test_name) AS lab_count
FROM fact_visit LEFT JOIN fact_lab USING (visit_id)
GROUP BY ALL
