SELECT
    line_id,
    record ->> 'id' AS id,
    record ->> 'source' AS source,
    record ->> 'account' AS account,
    record ->> 'region' AS region,
    record ->> 'detail-type' AS detail_type,
    CASE
        WHEN (record ->> 'time') SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN make_timestamp(epoch_us(try_cast(record ->> 'time' AS TIMESTAMPTZ)))
    END AS event_time,
    record ->> '$.detail.eventName' AS event_name,
    record ->> '$.detail.sourceIPAddress' AS source_ip,
    record ->> '$.detail.errorCode' AS error_code,
    CASE (record -> '$.detail.readOnly')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS read_only,
    record ->> '$.detail.userIdentity.type' AS identity_type,
    record ->> '$.detail.userIdentity.userName' AS identity_name,
    record ->> '$.detail.userIdentity.sessionContext.sessionIssuer.userName' AS issuer
FROM parsed_lines
WHERE folder = 'bus_events' AND record IS NOT NULL
