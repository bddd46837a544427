-- needs: audit_log_load
SELECT log_id, run_no, arg_min(user_name, line_no) AS user_name,
       arg_min(event_time, line_no) AS started_at,
       epoch_us(arg_max(event_time, line_no)) - epoch_us(arg_min(event_time, line_no))
       AS duration_us,
       count(*) AS event_count, sum(IF(severity = 'ERROR', violations, 0))::bigint AS error_rows,
       sum(IF(severity = 'WARN', violations, 0))::bigint AS warn_rows,
       arg_max(action, line_no) AS last_action, arg_max(entity, line_no) AS last_entity,
       bool_or(action = 'EXPORT' AND entity = 'QUARANTINE_OUTPUT') AS finished
FROM (
    SELECT *, count(*) FILTER (
                  previous IS NULL OR action IN ('DETECT', 'INGEST') AND previous != 'DETECT'
              ) OVER (PARTITION BY log_id ORDER BY line_no) AS run_no
    FROM (
        SELECT *, lag(action) OVER (PARTITION BY log_id ORDER BY line_no) AS previous
        FROM audit_log_load
        WHERE is_event
    )
)
GROUP BY log_id, run_no
