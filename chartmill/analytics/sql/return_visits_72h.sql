-- needs: completed_visits
SELECT a.provider_id, count(DISTINCT a.visit_id) AS index_visits,
       count(DISTINCT a.visit_id) FILTER (b.visit_id IS NOT NULL) AS returned_visits,
       count(DISTINCT a.visit_id) FILTER (a.icd_code = b.icd_code) AS same_code_visits,
       returned_visits / index_visits AS return_rate
FROM completed_visits a
LEFT JOIN completed_visits b
       ON a.patient_id_hash = b.patient_id_hash AND b.visit_date > a.visit_date
      AND b.visit_date <= a.visit_date + INTERVAL 72 HOURS
GROUP BY a.provider_id
