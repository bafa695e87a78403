SELECT
    event_time::DATE AS day,
    knowledge_base_id,
    count(*) AS documents,
    count(*) FILTER (sync_result = 'AVAILABLE') AS documents_available,
    count(*) FILTER (sync_result = 'UNAVAILABLE') AS documents_unavailable,
    count(DISTINCT sync_id) AS sync_runs
FROM sync_outcomes
GROUP BY ALL
