SELECT
    region,
    count(*) AS records,
    quantile_cont(lag, 0.5) AS median_seconds,
    quantile_cont(lag, 0.95) AS p95_seconds,
    max(lag) AS max_seconds,
    count(*) FILTER (lag > 3600) AS over_budget
FROM (SELECT region, date_diff('microsecond', event_time, delivered_at) / 1e6 AS lag FROM timed_records)
GROUP BY ALL
