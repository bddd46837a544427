WITH pieces AS (
    SELECT log_id, line_no, string_split(line_text, ' | ') AS p
    FROM (SELECT DISTINCT * FROM audit_lines)
), events AS (
    SELECT log_id, line_no, try_cast(p[1] AS timestamp) AS event_time, p[2] AS user_name,
           p[3] AS action, p[4] AS entity, array_to_string(p[5:], ' | ') AS details,
           IF(p[3] = 'VALIDATION', p[5], NULL) AS rule,
           IF(p[3] = 'VALIDATION', try_cast(p[6] AS bigint), NULL) AS violations,
           IF(p[3] = 'VALIDATION', p[7], NULL) AS severity
    FROM pieces
    WHERE len(p) >= 5
      AND regexp_full_match(p[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
      AND year(try_cast(p[1] AS timestamp)) > 0
      AND (p[3] IN ('DETECT', 'INGEST', 'EXPORT')
           OR p[3] = 'VALIDATION' AND len(p) = 7 AND regexp_full_match(p[5], '[A-Z_]+')
              AND regexp_full_match(p[6], '\d{1,12}') AND p[7] IN ('ERROR', 'WARN'))
)
SELECT log_id, line_no, event_time IS NOT NULL AS is_event, events.* EXCLUDE (log_id, line_no)
FROM pieces LEFT JOIN events USING (log_id, line_no)
