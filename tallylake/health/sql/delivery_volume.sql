SELECT
    folder,
    delivered_at::DATE AS day,
    count(DISTINCT object_key) AS files,
    count(*) AS lines,
    sum(strlen(line))::BIGINT AS bytes,
    count(record) AS readable_lines,
    count(DISTINCT object_key) - count(DISTINCT object_key) FILTER (record IS NOT NULL) AS files_without_rows
FROM parsed_lines
GROUP BY ALL
