-- Lists the runs that store each record, where the Spark job only computes their number.
WITH candidates AS (
    SELECT event_id, event_time, delivered_at, unnest([2, 3, 6]) AS lookback_hours
    FROM trail_calls
),
stored AS (
    SELECT
        lookback_hours,
        sum(len(list_filter(
            generate_series(date_trunc('hour', delivered_at), event_time + to_hours(lookback_hours), INTERVAL 1 HOUR),
            lambda run_at: run_at >= delivered_at
        ))) AS copies
    FROM candidates
    GROUP BY lookback_hours, event_id
)
SELECT
    lookback_hours,
    count(copies) AS events,
    coalesce(sum(copies), 0)::BIGINT AS stored_rows,
    count(*) FILTER (copies = 0) AS lost_events
FROM (SELECT unnest([2, 3, 6]) AS lookback_hours)
LEFT JOIN stored USING (lookback_hours)
GROUP BY ALL
