SELECT
    source_arn,
    source_name,
    consumed_source_size AS bytes_consumed,
    consumed_source_doc_count AS document_count,
    event_time
FROM size_reports
QUALIFY row_number() OVER (
    PARTITION BY source_arn
    ORDER BY millis DESC, bytes_consumed DESC NULLS LAST, document_count DESC NULLS LAST, source_name DESC NULLS LAST
) = 1
