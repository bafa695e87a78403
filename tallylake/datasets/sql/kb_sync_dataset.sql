SELECT
    knowledge_base_id,
    sync_id,
    data_source_id,
    document_title,
    document_id,
    document_status,
    sync_result,
    if(error_type <> '', error_type, 'None') AS error_type,
    if(error_message <> '', error_message, 'None') AS error_message,
    if(error_mitigation <> '', error_mitigation, 'None') AS error_mitigation,
    if(sync_result = 'AVAILABLE', 1, 0) AS documents_available,
    if(sync_result = 'UNAVAILABLE', 1, 0) AS documents_unavailable,
    1 AS documents,
    event_time
FROM sync_outcomes
