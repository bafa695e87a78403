SELECT event_id, event_time, event_name, actor, error_code, 'stored' AS origin
FROM stored_calls
UNION ALL
SELECT event_id, event_time, event_name, actor, error_code, 'inserted'
FROM trail_calls
ANTI JOIN api_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at) = 1
