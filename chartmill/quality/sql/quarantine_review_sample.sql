-- needs: patients_quarantine, visits_quarantine, labs_quarantine
SELECT entity, quarantine_rule,
       (row_number() OVER (PARTITION BY entity, quarantine_rule ORDER BY sha256(record_id)))::int
       AS sample_no,
       record_id, count(*) AS row_count,
       count(*) OVER (PARTITION BY entity, quarantine_rule) AS population
FROM (
    SELECT 'patients' AS entity, quarantine_rule, patient_id AS record_id FROM patients_quarantine
    UNION ALL SELECT 'visits', quarantine_rule, visit_id FROM visits_quarantine
    UNION ALL SELECT 'labs', quarantine_rule, visit_id FROM labs_quarantine
)
WHERE record_id IS NOT NULL
GROUP BY entity, quarantine_rule, record_id
QUALIFY sample_no <= 25
