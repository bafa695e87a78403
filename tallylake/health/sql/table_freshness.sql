SELECT
    table_name,
    date_trunc('second', last_event_time) AS last_event_time,
    date_diff('second', last_event_time, TIMESTAMP '2026-01-12') AS seconds_behind
FROM table_sizes
