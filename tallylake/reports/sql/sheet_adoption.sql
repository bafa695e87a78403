SELECT
    day,
    user_type,
    count(*) AS turns,
    count(DISTINCT user_name) AS active_users,
    count(DISTINCT conversation_id) AS conversations,
    count(*) FILTER (flow_id <> '-') AS flow_turns,
    count(*) FILTER (file_attachment NOT IN ('', '[]')) AS attachment_turns
FROM chat_turns
GROUP BY ALL
