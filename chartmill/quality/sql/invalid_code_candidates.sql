-- needs: fact_visit, dim_icd, diagnosis_metrics
SELECT bad.icd_code, visits, count(candidate) AS candidate_count,
       first(candidate ORDER BY replace(candidate, '.', '') != replace(bad.icd_code, '.', ''),
                                uses DESC, candidate) AS suggested_code
FROM (SELECT icd_code, count(*) AS visits FROM fact_visit WHERE NOT icd_valid_flag GROUP BY ALL) bad
LEFT JOIN (
    SELECT DISTINCT icd_code AS candidate, coalesce(diagnosis_count, 0) AS uses
    FROM dim_icd LEFT JOIN diagnosis_metrics USING (icd_code)
) ON levenshtein(candidate, bad.icd_code) = 1
WHERE bad.icd_code IS NOT NULL
GROUP BY ALL
