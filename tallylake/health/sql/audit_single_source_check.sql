SELECT
    event_source,
    count(*) AS stored_rows,
    count(DISTINCT event_id) AS events,
    event_source = 'workspace.cloud.example' AS allowed
FROM api_events
GROUP BY ALL
