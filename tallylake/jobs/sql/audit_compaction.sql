SELECT
    called_at::DATE AS event_date,
    count(*) AS rows_before,
    count(DISTINCT event_id) AS rows_after,
    min(called_at) AS first_time,
    max(called_at) AS last_time
FROM (SELECT event_id, make_timestamp(epoch_us(event_time)) AS called_at FROM api_events)
GROUP BY ALL
