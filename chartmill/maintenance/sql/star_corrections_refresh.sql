-- needs: visit_corrections_upsert, fact_lab, dim_provider, provider_metrics, diagnosis_metrics
WITH providers AS (SELECT provider_id, count(*) FROM visit_corrections_upsert GROUP BY ALL),
     codes AS (SELECT icd_code, count(*) FROM visit_corrections_upsert GROUP BY ALL),
     gone AS (FROM dim_provider EXCEPT SELECT provider_id FROM providers)
SELECT 'fact_lab' AS table_name, count(*) AS rows_written, 0::bigint AS rows_removed
FROM fact_lab l JOIN visit_corrections_upsert v USING (visit_id)
WHERE l.patient_id_hash IS DISTINCT FROM v.patient_id_hash
UNION ALL
SELECT 'dim_provider',
       (SELECT count(*) FROM (SELECT provider_id FROM providers EXCEPT FROM dim_provider)),
       (SELECT count(*) FROM gone)
UNION ALL
SELECT 'provider_metrics',
       (SELECT count(*) FROM (FROM providers EXCEPT FROM provider_metrics)),
       (SELECT count(*) FROM gone)
UNION ALL
SELECT 'diagnosis_metrics',
       (SELECT count(*) FROM (FROM codes EXCEPT FROM diagnosis_metrics)),
       (SELECT count(*)
        FROM (SELECT icd_code FROM diagnosis_metrics EXCEPT SELECT icd_code FROM codes))
