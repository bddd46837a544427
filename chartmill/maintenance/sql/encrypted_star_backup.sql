-- needs: visit_corrections_upsert, provider_metrics_refresh, quarantine_reprocess, fact_lab
SELECT visit_id, provider_id, visit_date, icd_code, billable_amount, patient_id_hash, correction_id,
       coalesce(lab_count, 0) AS lab_count, total_visits AS provider_visits
FROM visit_corrections_upsert
LEFT JOIN provider_metrics_refresh USING (provider_id)
LEFT JOIN (
    SELECT visit_id, count(*) AS lab_count
    FROM (
        SELECT visit_id FROM fact_lab
        UNION ALL SELECT visit_id FROM quarantine_reprocess WHERE outcome = 'RELEASED'
    )
    GROUP BY ALL
) USING (visit_id)
