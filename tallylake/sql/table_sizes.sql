SELECT table_name, count(millis) AS row_count, count(millis) AS event_count, max(event_time) AS last_event_time
FROM log_names
LEFT JOIN log_rows USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'api_events', count(*), count(DISTINCT event_id), make_timestamp(epoch_us(max(event_time)))
FROM api_events
