SELECT
    * REPLACE (make_timestamp(epoch_us(delivered_at)) AS delivered_at),
    make_timestamp(epoch_us(try_cast(eventtime AS TIMESTAMPTZ))) AS event_time
FROM trail_records
WHERE eventtime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    AND event_time IS NOT NULL
