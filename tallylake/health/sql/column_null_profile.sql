WITH counts AS (
    SELECT 'chat_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM chat_logs
    UNION ALL BY NAME
    SELECT 'feedback_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM feedback_logs
    UNION ALL BY NAME
    SELECT 'agent_hours_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM agent_hours_logs
    UNION ALL BY NAME
    SELECT 'agent_metadata_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM agent_metadata_logs
    UNION ALL BY NAME
    SELECT 'index_usage_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM index_usage_logs
    UNION ALL BY NAME
    SELECT 'kb_file_sync_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM kb_file_sync_logs
    UNION ALL BY NAME
    SELECT 'dlp_logs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dlp_logs
    UNION ALL BY NAME
    SELECT 'api_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM api_events
)
SELECT
    table_name,
    column_name,
    row_count,
    row_count - filled AS null_count,
    null_count / nullif(row_count, 0) AS null_share,
    row_count > 0 AND filled = 0 AS all_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
