SELECT
    *,
    CASE
        WHEN time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN make_timestamp(epoch_us(try_cast(time AS TIMESTAMPTZ)))
    END AS event_time
FROM bus_events
WHERE source = 'cloud.workspace' AND detail_type = 'API Call via Trail'
