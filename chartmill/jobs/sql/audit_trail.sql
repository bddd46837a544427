-- needs: validation_summary
SELECT 1 AS seq, 'INGEST' AS action, 'ALL' AS entity, 'Data loaded successfully' AS details
UNION ALL
SELECT rule_no + 1, 'VALIDATION', entity, concat_ws(' | ', rule, violations, severity)
FROM validation_summary
UNION ALL SELECT 12, 'EXPORT', 'EMR_OUTPUT', 'curated'
UNION ALL SELECT 13, 'EXPORT', 'QUARANTINE_OUTPUT', 'quarantine'
