WITH sent AS (
    SELECT 'chat_logs' AS table_name, * FROM chat_logs
    UNION ALL BY NAME SELECT 'feedback_logs' AS table_name, * FROM feedback_logs
    UNION ALL BY NAME SELECT 'agent_hours_logs' AS table_name, * FROM agent_hours_logs
    UNION ALL BY NAME SELECT 'agent_metadata_logs' AS table_name, * FROM agent_metadata_logs
    UNION ALL BY NAME SELECT 'index_usage_logs' AS table_name, * FROM index_usage_logs
    UNION ALL BY NAME SELECT 'kb_file_sync_logs' AS table_name, * FROM kb_file_sync_logs
    UNION ALL BY NAME SELECT 'dlp_logs' AS table_name, * FROM dlp_logs
),
distinct_events AS (
    SELECT * EXCLUDE (delivered_at), count(*) AS copies, count(DISTINCT delivered_at) AS deliveries
    FROM sent
    GROUP BY ALL
)
SELECT
    table_name,
    sum(copies)::BIGINT AS row_count,
    count(*) AS events,
    row_count - events AS repeated_rows,
    repeated_rows / row_count AS repeated_share,
    count(*) FILTER (deliveries > 1) AS redelivered_events,
    max(copies) AS max_copies
FROM distinct_events
GROUP BY table_name
