WITH marked AS (
    SELECT
        *,
        millis = max(millis) OVER (PARTITION BY conversation_id) AS is_last,
        system_message_id IN (
            SELECT system_message_id FROM feedback_logs WHERE feedback_type = 'Not Useful'
        ) AS is_disliked
    FROM chat_turns
    WHERE conversation_id IS NOT NULL
)
SELECT
    conversation_id,
    count(*) AS turns,
    count(*) FILTER (status_code <> 'success') AS failed_turns,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_seconds,
    count(*) FILTER (is_last AND status_code <> 'success') > 0 AS ended_in_failure,
    count(*) FILTER (is_disliked) AS disliked_turns
FROM marked
GROUP BY conversation_id
