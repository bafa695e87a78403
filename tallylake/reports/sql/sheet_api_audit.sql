SELECT
    event_time::DATE AS day,
    operation_kind,
    count(*) AS api_calls,
    count(*) FILTER (error_code = 'None') AS successful_calls,
    count(*) FILTER (error_code <> 'None') AS failed_calls,
    count(DISTINCT actor) AS actors
FROM stored_calls
GROUP BY ALL
