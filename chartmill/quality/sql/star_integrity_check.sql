-- needs: emr_batch_run, dim_icd, fact_visit
-- A fresh run breaks nothing but what it keeps on purpose.
SELECT table_name, rule, row_count AS rows_checked,
       CASE WHEN table_name = 'dim_icd' THEN (
                SELECT count(icd_code)
                FROM (FROM dim_icd QUALIFY count(*) OVER (PARTITION BY icd_code) > 1))
            WHEN rule = 'UNKNOWN_CODE' THEN (
                SELECT count(icd_code) FROM fact_visit WHERE NOT icd_valid_flag)
            ELSE 0 END AS violations
FROM emr_batch_run
JOIN (
    SELECT table_name, unnest(['REPEATED_KEY'] || rules) AS rule
    FROM (VALUES
        ('dim_patient', ['UNMASKED_NAME']),
        ('dim_provider', ['PROVIDER_WITHOUT_VISIT']),
        ('dim_icd', []),
        ('fact_visit', ['UNKNOWN_PATIENT', 'UNKNOWN_PROVIDER', 'UNKNOWN_CODE',
                        'PROVIDER_WITHOUT_TOTAL', 'CODE_WITHOUT_TOTAL']),
        ('fact_lab', ['UNKNOWN_VISIT', 'OTHER_PATIENT_THAN_VISIT']),
        ('provider_metrics', ['WRONG_TOTAL']),
        ('diagnosis_metrics', ['WRONG_TOTAL'])
    ) checks(table_name, rules)
) USING (table_name)
