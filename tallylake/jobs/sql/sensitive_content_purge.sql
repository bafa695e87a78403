WITH contents AS (
    SELECT 'chat_logs' AS table_name, event_timestamp, concat(user_message, system_text_message) AS content
    FROM chat_logs
    UNION ALL SELECT 'feedback_logs', event_timestamp, concat(feedback_details) FROM feedback_logs
    UNION ALL SELECT 'dlp_logs', event_timestamp, concat(file_name) FROM dlp_logs
    UNION ALL SELECT
        'agent_metadata_logs',
        event_timestamp,
        concat(magic_builder_query, instructions, custom_prompt_input, welcome_message, starter_prompts)
    FROM agent_metadata_logs
)
SELECT
    table_name,
    make_timestamp(if(event_timestamp > 1e11, event_timestamp // 1000, event_timestamp) * 1000000)::DATE AS day,
    count(*) AS rows_kept,
    count(*) FILTER (content <> '') AS rows_with_content,
    sum(strlen(content))::BIGINT AS bytes_removed
FROM contents
GROUP BY ALL
