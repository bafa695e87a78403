SELECT
    *,
    if(event_timestamp > 1e11, event_timestamp, event_timestamp * 1000) AS millis,
    make_timestamp(millis // 1000 * 1000000) AS event_time,
    coalesce(nullif(string_split(user_arn, '/')[-1], ''), user_arn, 'unknown') AS user_name
FROM agent_metadata_logs
