-- needs: judged_labs
SELECT visit_id, test_name, test_value, received_at, failed AS quarantine_rule, 'ERROR' AS severity
FROM judged_labs
WHERE failed IS NOT NULL
