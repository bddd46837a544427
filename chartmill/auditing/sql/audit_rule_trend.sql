-- needs: audit_log_load
SELECT log_id, line_no, entity, rule, violations, avg(violations) OVER recent AS baseline,
       coalesce(
           violations >= 10 AND violations * count(*) OVER recent > 3 * sum(violations) OVER recent,
           false
       ) AS spike
FROM audit_log_load
WHERE action = 'VALIDATION'
WINDOW recent AS (
    PARTITION BY log_id, entity, rule ORDER BY line_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
