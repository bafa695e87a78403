SELECT
    dlp_setting_id,
    request_id,
    event_time,
    last_updated_by,
    member.key AS field,
    member.value ->> 'old' AS old_value,
    member.value ->> 'new' AS new_value
FROM dlp_events, LATERAL json_each(if(json_valid(changes), changes, NULL)) AS member
WHERE event_type = 'DLP_SETTING_UPDATED' AND regexp_matches(changes, '^\s*\{')
