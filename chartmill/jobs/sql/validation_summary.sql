-- needs: judged_patients, judged_visits, judged_labs, standard_rules
WITH outcomes AS (
    SELECT o.entity, coalesce(r.rule_no, 11) AS failed_no
    FROM (
        SELECT 'patients' AS entity, failed FROM judged_patients
        UNION ALL SELECT 'visits', failed FROM judged_visits
        UNION ALL SELECT 'labs', failed FROM judged_labs
    ) o LEFT JOIN standard_rules r ON o.entity = r.entity AND o.failed = r.rule
)
SELECT r.*, count(*) FILTER (failed_no >= rule_no) AS rows_checked,
       count(*) FILTER (failed_no = rule_no) AS violations
FROM standard_rules r LEFT JOIN outcomes o ON r.entity = o.entity
GROUP BY ALL
