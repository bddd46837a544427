-- needs: labs_quarantine, visits_quarantine, standard_rules
SELECT visit_id, coalesce(cause, 'UNKNOWN_VISIT') AS cause, count(*) AS lab_rows,
       coalesce(visit_rows, 0) AS visit_rows, min(received_at) AS first_received_at
FROM labs_quarantine
LEFT JOIN (
    SELECT visit_id, arg_max(rule, rule_no) AS cause, count(*) AS visit_rows
    FROM visits_quarantine q JOIN standard_rules ON entity = 'visits' AND rule = quarantine_rule
    WHERE q.severity = 'ERROR'
    GROUP BY ALL
) USING (visit_id)
WHERE quarantine_rule = 'ORPHAN_VISIT_ID'
GROUP BY ALL
