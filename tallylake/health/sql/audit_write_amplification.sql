SELECT
    make_timestamp(epoch_us(event_time))::DATE AS day,
    count(*) AS stored_rows,
    count(DISTINCT event_id) AS events,
    stored_rows / events AS amplification,
    max(copies) AS max_copies,
    count(*) FILTER (copies = 1) AS single_copy_events
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM api_events)
GROUP BY day
