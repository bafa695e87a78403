WITH calls AS (
    SELECT min(event_time) AS event_time, event_id IN (SELECT event_id FROM api_events) AS is_stored
    FROM trail_calls
    GROUP BY event_id
)
SELECT
    event_time::DATE AS day,
    count(*) AS trail_events,
    count(*) FILTER (is_stored) AS stored_events,
    count(*) FILTER (NOT is_stored) AS missing_events,
    min(event_time) FILTER (NOT is_stored) AS first_missing_time
FROM calls
GROUP BY ALL
