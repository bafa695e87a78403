WITH lists AS (
    SELECT *, 'granted' AS direction, permissions_granted AS permissions FROM agent_changes
    UNION ALL
    SELECT *, 'revoked', permissions_revoked FROM agent_changes
),
entries AS (
    SELECT *, unnest(json_extract(if(json_valid(permissions), permissions, NULL), '$[*]')) AS entry
    FROM lists
)
SELECT
    agent_id,
    request_id,
    event_time,
    user_name AS changed_by,
    direction,
    entry ->> 'principal' AS principal,
    unnest(entry ->> '$.actions[*]') AS action
FROM entries
