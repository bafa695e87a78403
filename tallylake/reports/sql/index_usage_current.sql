SELECT source_type, source_name, round(consumed_source_size / 2 ** 20, 2) AS mb, consumed_source_doc_count AS docs
FROM current_sources
ORDER BY consumed_source_size DESC NULLS LAST
