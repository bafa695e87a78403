WITH current_names AS (
    SELECT agent_id, last(agent_name ORDER BY millis, agent_name) AS agent_name
    FROM agent_changes
    WHERE agent_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    agent_id,
    agent_name,
    count(*) AS turns,
    count(DISTINCT user_arn) AS users,
    avg(if(status_code <> 'success', 1, 0)) AS failure_rate,
    count(*) FILTER (feedback_type = 'Useful') AS rated_useful,
    count(*) FILTER (feedback_type = 'Not Useful') AS rated_not_useful,
    rated_useful / nullif(rated_useful + rated_not_useful, 0) AS satisfaction
FROM chat_logs
LEFT JOIN latest_ratings USING (system_message_id)
LEFT JOIN current_names USING (agent_id)
WHERE agent_id IS NOT NULL
GROUP BY agent_id, agent_name
