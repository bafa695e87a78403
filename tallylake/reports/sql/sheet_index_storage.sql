SELECT
    source_type,
    count(*) AS sources,
    sum(consumed_source_size)::BIGINT AS bytes_consumed,
    sum(round(consumed_source_size / 2 ** 20, 3)) AS megabytes_consumed,
    sum(consumed_source_doc_count)::BIGINT AS document_count,
    max(consumed_index_size) AS total_index_bytes
FROM current_sources
GROUP BY ALL
