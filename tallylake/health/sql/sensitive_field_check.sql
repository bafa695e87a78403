WITH stored AS (
    SELECT 'chat_logs' AS table_name, event_time, to_json(entry) AS entry FROM chat_turns AS entry
    UNION ALL SELECT 'feedback_logs', event_time, to_json(entry) FROM answer_ratings AS entry
    UNION ALL SELECT 'agent_metadata_logs', event_time, to_json(entry) FROM agent_changes AS entry
    UNION ALL SELECT 'dlp_logs', event_time, to_json(entry) FROM dlp_events AS entry
),
sightings AS (
    SELECT table_name, field, if((entry ->> field) <> '', event_time, NULL) AS seen_at
    FROM sensitive_fields
    LEFT JOIN stored USING (table_name)
)
SELECT table_name, field, count(seen_at) AS rows_with_content, min(seen_at) AS first_time, max(seen_at) AS last_time
FROM sightings
GROUP BY ALL
