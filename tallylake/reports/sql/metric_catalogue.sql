WITH pairs AS (
    SELECT feedback_type FROM chat_logs JOIN feedback_logs USING (system_message_id)
),
verdicts AS (
    SELECT system_message_id FROM feedback_logs WHERE feedback_type IS NOT NULL
)
SELECT 'active_users' AS metric, count(DISTINCT user_name)::DOUBLE AS value FROM chat_turns
UNION ALL SELECT 'conversations', count(DISTINCT conversation_id) FROM chat_logs
UNION ALL SELECT 'successful_answers', count(*) FROM chat_logs WHERE status_code = 'success'
UNION ALL SELECT 'failed_answers', count(*) FROM chat_logs WHERE status_code <> 'success'
UNION ALL SELECT 'rated_useful', count(*) FROM pairs WHERE feedback_type = 'Useful'
UNION ALL SELECT 'rated_not_useful', count(*) FROM pairs WHERE feedback_type = 'Not Useful'
UNION ALL SELECT 'unrated_answers', count(*) FROM chat_logs ANTI JOIN verdicts USING (system_message_id)
UNION ALL
SELECT 'billable_overage_hours', coalesce(sum(usage_hours), 0) FROM agent_hours_logs WHERE usage_group = 'Extra'
UNION ALL SELECT 'current_storage_bytes', coalesce(sum(consumed_source_size), 0) FROM current_sources
UNION ALL SELECT 'searchable_documents', count(*) FROM kb_file_sync_logs WHERE sync_result = 'AVAILABLE'
UNION ALL SELECT 'api_changes', count(*) FROM stored_calls WHERE operation_kind <> 'Read'
UNION ALL SELECT 'failed_calls', count(*) FROM stored_calls WHERE error_code <> 'None'
