SELECT
    knowledge_base_id,
    document_status,
    if(error_type <> '', error_type, '(none)') AS error_type,
    if(error_mitigation <> '', error_mitigation, '(none)') AS suggested_fix,
    count(*) AS documents
FROM kb_file_sync_logs
WHERE sync_result <> 'AVAILABLE'
GROUP BY ALL
ORDER BY documents DESC
