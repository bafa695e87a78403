SELECT
    *,
    if(event_timestamp > 1e11, event_timestamp, event_timestamp * 1000) AS millis,
    make_timestamp(millis // 1000 * 1000000) AS event_time
FROM (
    SELECT 'chat_logs' AS table_name, event_timestamp, delivered_at FROM chat_logs
    UNION ALL SELECT 'feedback_logs', event_timestamp, delivered_at FROM feedback_logs
    UNION ALL SELECT 'agent_hours_logs', event_timestamp, delivered_at FROM agent_hours_logs
    UNION ALL SELECT 'agent_metadata_logs', event_timestamp, delivered_at FROM agent_metadata_logs
    UNION ALL SELECT 'index_usage_logs', event_timestamp, delivered_at FROM index_usage_logs
    UNION ALL SELECT 'kb_file_sync_logs', event_timestamp, delivered_at FROM kb_file_sync_logs
    UNION ALL SELECT 'dlp_logs', event_timestamp, delivered_at FROM dlp_logs
)
