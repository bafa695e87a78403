SELECT status_code, message_scope, agent_id, count(*) AS turns
FROM chat_logs
WHERE status_code <> 'success'
GROUP BY ALL
ORDER BY turns DESC
