SELECT *
FROM (VALUES
    (1, 'patients', 'NULL_VIOLATION', 'ERROR'),
    (2, 'patients', 'DUPLICATE_RECORD', 'ERROR'),
    (3, 'patients', 'DOB_IN_FUTURE', 'ERROR'),
    (4, 'visits', 'NULL_VIOLATION', 'ERROR'),
    (5, 'visits', 'DUPLICATE_RECORD', 'ERROR'),
    (6, 'visits', 'VISIT_BEFORE_DOB', 'ERROR'),
    (7, 'labs', 'NULL_VIOLATION', 'ERROR'),
    (8, 'labs', 'DUPLICATE_RECORD', 'ERROR'),
    (9, 'labs', 'ORPHAN_VISIT_ID', 'ERROR'),
    (10, 'visits', 'INVALID_ICD_CODE', 'WARN')
) rules(rule_no, entity, rule, severity)
