SELECT
    event_type,
    policy_action,
    count(*) AS events,
    sum(file_size)::BIGINT AS bytes,
    count(DISTINCT user_arn) FILTER (user_arn <> 'system') AS users
FROM dlp_logs
GROUP BY ALL
