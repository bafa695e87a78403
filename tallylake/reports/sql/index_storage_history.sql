-- Finds every source's report for every day, where the Spark job only carries changes forward.
WITH in_force AS (
    SELECT day, millis, consumed_source_size, consumed_source_doc_count
    FROM (SELECT DATE '2025-11-10' + range::INT AS day FROM range(63))
    LEFT JOIN size_reports ON event_time::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, source_arn
        ORDER BY millis DESC, consumed_source_size DESC NULLS LAST, consumed_source_doc_count DESC NULLS LAST
    ) = 1
)
SELECT
    day,
    count(millis) AS sources,
    coalesce(sum(consumed_source_size), 0)::BIGINT AS bytes_consumed,
    coalesce(sum(consumed_source_doc_count), 0)::BIGINT AS document_count
FROM in_force
GROUP BY ALL
