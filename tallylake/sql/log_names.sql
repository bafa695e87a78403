SELECT unnest([
    'chat_logs', 'feedback_logs', 'agent_hours_logs', 'agent_metadata_logs', 'index_usage_logs',
    'kb_file_sync_logs', 'dlp_logs'
]) AS table_name
