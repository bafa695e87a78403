SELECT 'chat_activity' AS dataset, count(*) AS row_count, 20 AS column_count, max(event_time) AS last_event_time
FROM chat_turns
LEFT JOIN feedback_logs USING (system_message_id)
UNION ALL SELECT 'agent_hours', count(*), 9, max(event_time) FROM metered_hours
UNION ALL SELECT 'index_storage', count(*), 8, max(event_time) FROM current_sources
UNION ALL SELECT 'kb_sync', count(*), 14, max(event_time) FROM sync_outcomes
UNION ALL SELECT 'api_audit', count(*), 16, max(event_time) FROM stored_calls
