-- needs: dim_patient, dim_provider, dim_icd, fact_visit, fact_lab
-- needs: provider_metrics, diagnosis_metrics
-- needs: patients_quarantine, visits_quarantine, labs_quarantine
SELECT 'dim_patient' AS table_name, 'curated' AS layer, count(*) AS row_count,
       0::bigint AS error_rows
FROM dim_patient
UNION ALL SELECT 'dim_provider', 'curated', count(*), 0 FROM dim_provider
UNION ALL SELECT 'dim_icd', 'curated', count(*), 0 FROM dim_icd
UNION ALL SELECT 'fact_visit', 'curated', count(*), 0 FROM fact_visit
UNION ALL SELECT 'fact_lab', 'curated', count(*), 0 FROM fact_lab
UNION ALL SELECT 'provider_metrics', 'curated', count(*), 0 FROM provider_metrics
UNION ALL SELECT 'diagnosis_metrics', 'curated', count(*), 0 FROM diagnosis_metrics
UNION ALL SELECT 'patients_quarantine', 'quarantine', count(*), count(*) FROM patients_quarantine
UNION ALL SELECT 'labs_quarantine', 'quarantine', count(*), count(*) FROM labs_quarantine
UNION ALL
SELECT 'visits_quarantine', 'quarantine', count(*), count(*) FILTER (severity = 'ERROR')
FROM visits_quarantine
