-- needs: fact_visit, visit_corrections_upsert
SELECT provider_id, count(b.visit_id) AS visits_before,
       count(*) FILTER (b.visit_id IS NULL) AS visits_gained,
       count(*) FILTER (a.visit_id IS NULL) AS visits_lost, count(a.visit_id) AS total_visits
FROM fact_visit b FULL JOIN visit_corrections_upsert a USING (visit_id, provider_id)
GROUP BY ALL
