-- needs: judged_visits
SELECT location, date_trunc('month', received_at)::date AS received_month, count(*) AS row_count,
       count(*) FILTER (failed = 'NULL_VIOLATION') AS null_rows,
       count(*) FILTER (failed = 'DUPLICATE_RECORD') AS duplicate_rows,
       count(*) FILTER (failed = 'VISIT_BEFORE_DOB') AS before_birth_rows,
       count(*) FILTER (failed = 'INVALID_ICD_CODE') AS invalid_code_rows,
       count(*) FILTER (failed != 'INVALID_ICD_CODE') / count(*) AS error_rate
FROM judged_visits
GROUP BY ALL
