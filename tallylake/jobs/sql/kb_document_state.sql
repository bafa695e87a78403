SELECT
    knowledge_base_id,
    document_id,
    document_status,
    sync_result,
    if(error_type <> '', error_type, 'None') AS error_type,
    sync_result IS NOT DISTINCT FROM 'AVAILABLE' AS searchable,
    event_time,
    max(if(searchable, event_time, NULL)) OVER (PARTITION BY knowledge_base_id, document_id) AS last_available_at
FROM sync_outcomes AS outcome
WHERE knowledge_base_id IS NOT NULL AND document_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY knowledge_base_id, document_id
    ORDER BY
        millis DESC,
        sync_result DESC NULLS LAST,
        document_status DESC NULLS LAST,
        outcome.error_type DESC NULLS LAST
) = 1
