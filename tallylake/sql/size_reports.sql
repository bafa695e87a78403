SELECT
    *,
    if(event_timestamp > 1e11, event_timestamp, event_timestamp * 1000) AS millis,
    make_timestamp(millis // 1000 * 1000000) AS event_time
FROM index_usage_logs
