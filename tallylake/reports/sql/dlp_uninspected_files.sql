WITH settings AS (
    SELECT *
    FROM dlp_events
    WHERE event_type IN ('DLP_SETTING_CREATED', 'DLP_SETTING_UPDATED', 'DLP_SETTING_DELETED')
    QUALIFY row_number() OVER (
        PARTITION BY dlp_setting_id, millis
        ORDER BY
            event_type = 'DLP_SETTING_DELETED' DESC,
            event_type DESC,
            status DESC NULLS LAST,
            provider_outage_mode DESC NULLS LAST
    ) = 1
)
SELECT
    f.request_id,
    f.event_time,
    f.user_arn,
    f.dlp_setting_id,
    f.failure_type,
    f.policy_action,
    f.file_size,
    s.event_type AS setting_event,
    s.status AS setting_status,
    s.provider_outage_mode,
    s.event_time AS setting_time
FROM dlp_events f
ASOF LEFT JOIN settings s ON f.dlp_setting_id = s.dlp_setting_id AND f.millis >= s.millis
WHERE f.event_type = 'DLP_INSPECTION_FAILED'
