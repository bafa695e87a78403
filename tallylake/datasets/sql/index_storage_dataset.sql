SELECT
    source_name,
    source_type,
    source_arn,
    consumed_source_size AS bytes_consumed,
    round(bytes_consumed / 2 ** 20, 3) AS megabytes_consumed,
    consumed_source_doc_count AS document_count,
    consumed_index_size AS total_index_bytes,
    event_time
FROM current_sources
