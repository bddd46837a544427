-- needs: fact_visit
SELECT visit_id, icd_code, visit_date, change_type = 'ADD' AS icd_valid_flag, effective_date
FROM (
    SELECT *
    FROM fact_visit
    JOIN icd_changes ON icd_code = $code(diagnosis_code) AND effective_date <= visit_date::date
    WHERE $present(diagnosis_code) IS NOT NULL AND change_type IN ('ADD', 'RETIRE')
    QUALIFY row_number() OVER (
        PARTITION BY visit_id ORDER BY effective_date DESC, change_type DESC
    ) = 1
) decided
WHERE decided.icd_valid_flag != (change_type = 'ADD')
