SELECT *
FROM size_reports
QUALIFY row_number() OVER (
    PARTITION BY source_arn
    ORDER BY
        millis DESC,
        consumed_source_size DESC NULLS LAST,
        consumed_source_doc_count DESC NULLS LAST,
        consumed_index_size DESC NULLS LAST,
        source_name DESC NULLS LAST,
        source_type DESC NULLS LAST
) = 1
