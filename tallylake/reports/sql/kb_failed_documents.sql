SELECT
    knowledge_base_id,
    document_id,
    if(error_type <> '', error_type, 'None') AS error_type,
    if(error_mitigation <> '', error_mitigation, 'None') AS suggested_fix,
    count(*) AS failures,
    max(event_time) AS last_failed_at
FROM sync_outcomes
WHERE document_status IN ('FAILED', 'SKIPPED')
GROUP BY ALL
