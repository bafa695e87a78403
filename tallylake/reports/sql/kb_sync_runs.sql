SELECT
    knowledge_base_id,
    sync_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS documents,
    count(*) FILTER (sync_result = 'AVAILABLE') AS documents_available,
    count(*) FILTER (sync_result = 'UNAVAILABLE') AS documents_unavailable,
    documents_available = 0 AS nothing_indexed,
    coalesce(first(error_type ORDER BY alike DESC, error_type) FILTER (error_type <> ''), 'None') AS top_error_type
FROM (SELECT *, count(*) OVER (PARTITION BY knowledge_base_id, sync_id, error_type) AS alike FROM sync_outcomes)
GROUP BY knowledge_base_id, sync_id
