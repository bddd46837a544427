-- needs: clean_labs, clean_visits
SELECT l.visit_id, test_name, test_value, l.received_at AS lab_received_at, provider_id,
       v.received_at AS visit_received_at, v.visit_id IS NOT NULL AS matched
FROM clean_labs l
LEFT JOIN clean_visits v
       ON l.visit_id = v.visit_id
      AND v.received_at BETWEEN l.received_at - INTERVAL 168 HOURS
                            AND l.received_at + INTERVAL 168 HOURS
WHERE l.visit_id IS NOT NULL
