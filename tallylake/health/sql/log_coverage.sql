WITH event_days AS (
    SELECT table_name, event_time::DATE AS day FROM log_rows
    UNION
    SELECT 'api_events', event_time::DATE FROM stored_calls
),
pauses AS (
    SELECT event_days.*, event_days.day - earlier.day - 1 AS silence
    FROM event_days
    ASOF LEFT JOIN event_days AS earlier ON event_days.table_name = earlier.table_name AND event_days.day > earlier.day
)
SELECT
    table_name,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS active_days,
    last_day - first_day + 1 - active_days AS silent_days,
    coalesce(max(silence), 0) AS longest_silence_days
FROM pauses
GROUP BY table_name
