SELECT
    id,
    time,
    region,
    detail.eventname AS event_name,
    detail.errorcode AS error_code,
    detail.readonly AS read_only
FROM workspace_envelopes
