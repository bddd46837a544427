-- needs: fact_visit
SELECT * FROM fact_visit
