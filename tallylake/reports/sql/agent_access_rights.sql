WITH deleted_agents AS (
    SELECT agent_id
    FROM agent_changes
    GROUP BY agent_id
    HAVING max(millis) = max(millis) FILTER (event_name = 'DeleteAgent')
),
lists AS (
    SELECT agent_id, millis, event_time, kind, list
    FROM (
        SELECT
            *,
            unnest(['state', 'granted', 'revoked']) AS kind,
            unnest([permissions_state, permissions_granted, permissions_revoked]) AS list
        FROM agent_changes
    )
    ANTI JOIN deleted_agents USING (agent_id)
    WHERE agent_id IS NOT NULL AND json_valid(list) AND regexp_matches(list, '^\s*\[')
),
states AS (
    SELECT * FROM lists
    WHERE kind = 'state'
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY millis DESC, list DESC) = 1
),
in_effect AS (
    SELECT * FROM states
    UNION ALL
    SELECT lists.* FROM lists LEFT JOIN states USING (agent_id)
    WHERE lists.kind <> 'state' AND lists.millis > coalesce(states.millis, 0)
),
rights AS (
    SELECT *, entry ->> 'principal' AS principal, unnest(entry ->> '$.actions[*]') AS action
    FROM (SELECT *, unnest(json_extract(list, '$[*]')) AS entry FROM in_effect)
)
SELECT agent_id, event_time AS stated_at, principal, action
FROM rights
QUALIFY kind <> 'revoked'
    AND row_number() OVER (PARTITION BY agent_id, principal, action ORDER BY millis DESC, kind = 'revoked' DESC) = 1
