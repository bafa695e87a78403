SELECT
    event_time::DATE AS day,
    event_name,
    count(*) AS operations,
    count(DISTINCT agent_id) AS agents,
    count(DISTINCT user_arn) AS users
FROM agent_changes
GROUP BY ALL
