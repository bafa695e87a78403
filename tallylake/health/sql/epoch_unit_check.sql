SELECT
    table_name,
    if(event_timestamp > 1e11, 'milliseconds', 'seconds') AS unit,
    count(*) AS row_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM log_rows
GROUP BY ALL
