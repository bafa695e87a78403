SELECT
    agent_id,
    agent_name,
    agent_status,
    version,
    event_name AS last_event,
    event_name IS NOT DISTINCT FROM 'DeleteAgent' AS deleted,
    min(if(event_name = 'CreateAgent', event_time, NULL)) OVER (PARTITION BY agent_id) AS created_at,
    event_time AS changed_at
FROM agent_changes
WHERE agent_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY agent_id
    ORDER BY
        millis DESC,
        deleted DESC,
        event_name DESC NULLS LAST,
        version DESC NULLS LAST,
        agent_name DESC NULLS LAST,
        agent_status DESC NULLS LAST
) = 1
