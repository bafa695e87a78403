SELECT
    record ->> 'eventID' AS event_id,
    make_timestamp(epoch_us(try_cast(record ->> 'eventTime' AS TIMESTAMPTZ))) AS event_time,
    record ->> 'eventName' AS event_name,
    list_filter(
        [
            record ->> '$.userIdentity.sessionContext.sessionIssuer.userName',
            record ->> '$.userIdentity.userName',
            record ->> '$.userIdentity.type',
            'unknown'
        ],
        lambda name: name <> ''
    )[1] AS actor,
    coalesce(nullif(record ->> 'errorCode', ''), 'None') AS error_code,
    if((record ->> 'readOnly') ILIKE 'true', 'Yes', 'No') AS is_read_only,
    CASE
        WHEN regexp_matches(event_name, '^(Create|Update|Delete)') THEN event_name[:6]
        WHEN regexp_matches(event_name, '^(Describe|List|Search|Get)') THEN 'Read'
        ELSE 'Other'
    END AS operation_kind
FROM file_records
WHERE starts_with(object_key, 'AWSLogs/000011112222/CloudTrail/us-east-1/')
    AND folder_date >= DATE '2025-12-13'
    AND (record ->> 'eventSource') = 'workspace.cloud.example'
    AND (record ->> 'eventTime') SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    AND event_time IS NOT NULL
    AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time) = 1
