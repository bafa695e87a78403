SELECT event_id, event_time, event_name, actor, error_code, is_read_only, operation_kind
FROM trail_calls
WHERE delivered_at <= event_time + INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at) = 1
