SELECT event_id, min(event_time) AS event_time, count(*) AS copies
FROM (SELECT TIMESTAMP '2026-01-11' + to_hours(unnest([18, 19, 22, 22, 23])) AS run_at)
JOIN trail_calls ON delivered_at <= run_at AND event_time >= run_at - INTERVAL 3 HOUR
WHERE folder_date >= DATE '2026-01-09'
GROUP BY ALL
