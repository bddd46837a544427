-- needs: fact_visit
SELECT provider_id, count(*) AS total_visits FROM fact_visit GROUP BY ALL
