-- needs: standardized_patients, clean_visits, clean_labs, dim_icd, validation_summary
WITH older_patients AS (
    SELECT patient_id, born_at,
           CASE WHEN NOT complete THEN 1
                WHEN count(*) OVER (PARTITION BY patient_id, complete) > 1 THEN 2
                WHEN born_at > TIMESTAMP '2026-01-05' THEN 3 END AS failed_no
    FROM (
        SELECT *, patient_id IS NOT NULL AND born_at IS NOT NULL
                  AND born_at BETWEEN '1677-09-21 00:12:44' AND '2262-04-11 23:47:16' AS complete
        FROM standardized_patients
    )
), older_visits AS (
    SELECT visit_id,
           CASE WHEN NOT complete THEN 4
                WHEN count(*) OVER (PARTITION BY visit_id, complete) > 1 THEN 5
                WHEN visit_date < born_at THEN 6
                WHEN coalesce(normal_code, 'NAN')
                     NOT IN (SELECT coalesce(icd_code, 'NAN') FROM dim_icd) THEN 10 END AS failed_no
    FROM (
        SELECT *, visit_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
                  AND visit_date IS NOT NULL
                  AND visit_date BETWEEN '1677-09-21 00:12:44' AND '2262-04-11 23:47:16' AS complete
        FROM clean_visits
    ) v LEFT JOIN older_patients p ON v.patient_id = p.patient_id AND p.failed_no IS NULL
), older_labs AS (
    SELECT CASE WHEN NOT complete THEN 7
                WHEN count(*) OVER (PARTITION BY visit_id, coalesce(test_name, 'NAN'), complete) > 1
                THEN 8
                WHEN visit_id NOT IN (
                    SELECT visit_id FROM older_visits WHERE coalesce(failed_no, 10) = 10
                ) THEN 9 END AS failed_no
    FROM (SELECT *, visit_id IS NOT NULL AND test_value IS NOT NULL AS complete FROM clean_labs)
), failures AS (
    SELECT failed_no FROM older_patients
    UNION ALL SELECT failed_no FROM older_visits
    UNION ALL SELECT failed_no FROM older_labs
)
SELECT rule_no, entity, rule, severity, count(failed_no) AS violations,
       s.violations AS default_violations
FROM validation_summary s LEFT JOIN failures ON failed_no = rule_no
GROUP BY rule_no, entity, rule, severity, s.violations
