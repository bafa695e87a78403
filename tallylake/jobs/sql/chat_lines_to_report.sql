WITH dislikes AS (
    SELECT DISTINCT record ->> 'system_message_id' AS answer
    FROM parsed_lines
    WHERE folder = 'feedback_logs' AND outcome = 'loaded' AND (record ->> 'feedback_type') = 'Not Useful'
)
SELECT
    event_time::DATE AS day,
    count(*) AS turns,
    count(DISTINCT record ->> 'user_arn') AS users,
    count(*) FILTER ((record ->> 'status_code') <> 'success') AS failures,
    count(*) FILTER ((record ->> 'cited_resource') NOT IN ('', '[]')) AS cited,
    count(answer) AS disliked
FROM parsed_lines
LEFT JOIN dislikes ON answer = (record ->> 'system_message_id')
WHERE folder = 'chat_logs' AND outcome = 'loaded'
GROUP BY ALL
