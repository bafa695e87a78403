WITH counted AS (
    SELECT agent_id, millis, event_name, version, agent_name
    FROM agent_changes
    WHERE agent_id IS NOT NULL AND event_name IN ('CreateAgent', 'UpdateAgent', 'DeleteAgent')
    QUALIFY row_number() OVER (
        PARTITION BY agent_id, millis
        ORDER BY event_name = 'DeleteAgent' DESC, version DESC NULLS LAST, agent_name DESC NULLS LAST
    ) = 1
),
periods AS (
    SELECT *, lead(millis) OVER (PARTITION BY agent_id ORDER BY millis) AS ended_at FROM counted
),
judged_turns AS (
    SELECT
        *,
        system_message_id IN (
            SELECT system_message_id FROM feedback_logs WHERE feedback_type = 'Not Useful'
        ) AS disliked
    FROM chat_turns
)
SELECT
    p.agent_id,
    make_timestamp(p.millis * 1000) AS valid_from,
    make_timestamp(p.ended_at * 1000) AS valid_to,
    p.version,
    p.agent_name,
    count(t.millis) AS turns,
    count(*) FILTER (t.status_code <> 'success') AS failed_turns,
    count(*) FILTER (t.disliked) AS disliked_turns
FROM periods p
LEFT JOIN judged_turns t
    ON t.agent_id = p.agent_id AND t.millis >= p.millis AND t.millis < coalesce(p.ended_at, 1e18::BIGINT)
WHERE p.event_name <> 'DeleteAgent'
GROUP BY ALL
