SELECT
    *,
    make_timestamp(if(event_timestamp > 1e11, event_timestamp // 1000, event_timestamp) * 1000000) AS event_time,
    event_time::DATE AS day,
    coalesce(nullif(string_split(user_arn, '/')[-1], ''), user_arn, 'unknown') AS user_name
FROM agent_hours_logs
