SELECT
    * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at),
    split_part(object_key, '/', 1) AS folder,
    if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL)::JSON AS record,
    try_cast(regexp_extract(record ->> 'event_timestamp', '^\d{1,13}$') AS BIGINT) AS event_timestamp,
    CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN json_type(record, 'resource_arn') = 'VARCHAR' AND event_timestamp IS NOT NULL THEN 'loaded'
        ELSE 'incomplete'
    END AS outcome,
    CASE
        WHEN outcome = 'loaded'
            THEN make_timestamp(if(event_timestamp > 1e11, event_timestamp // 1000, event_timestamp) * 1000000)
    END AS event_time
FROM log_lines
