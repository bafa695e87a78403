WITH days AS (
    SELECT range::DATE AS folder_date FROM range(DATE '2025-12-20', DATE '2026-01-10', INTERVAL 1 DAY)
),
own_files AS (
    SELECT folder_date, delivered_at, json_extract(if(json_valid(body), body, NULL), '$.Records') AS sent
    FROM days
    JOIN trail_files
        ON starts_with(object_key, 'AWSLogs/000011112222/CloudTrail/us-east-1/' || strftime(folder_date, '%Y/%m/%d/'))
),
file_counts AS (
    SELECT folder_date, count(*) AS files, count(*) FILTER (json_type(sent) IS DISTINCT FROM 'ARRAY') AS broken
    FROM own_files
    GROUP BY ALL
),
judged AS (
    SELECT
        folder_date,
        (record ->> 'eventSource') = 'workspace.cloud.example' AS is_own,
        record ->> 'eventID' AS id,
        if(
            (record ->> 'eventTime') SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)',
            epoch_us(delivered_at) - epoch_us(try_cast(record ->> 'eventTime' AS TIMESTAMPTZ)),
            NULL
        ) AS lag
    FROM (SELECT *, unnest(json_extract(sent, '$[*]')) AS record FROM own_files)
),
record_counts AS (
    SELECT
        folder_date,
        count(*) AS records,
        count(*) FILTER (is_own) AS own,
        count(DISTINCT id) FILTER (is_own) AS events,
        count(*) FILTER (is_own AND lag IS NULL) AS invalid,
        count(*) FILTER (is_own AND lag > 3600 * 1000000::BIGINT) AS late
    FROM judged
    GROUP BY ALL
)
SELECT
    folder_date,
    coalesce(files, 0) AS files,
    coalesce(broken, 0) AS broken_files,
    coalesce(records, 0) AS records,
    coalesce(own, 0) AS workspace_records,
    coalesce(events, 0) AS workspace_events,
    coalesce(invalid, 0) AS invalid_times,
    coalesce(late, 0) AS late_records
FROM days
LEFT JOIN file_counts USING (folder_date)
LEFT JOIN record_counts USING (folder_date)
