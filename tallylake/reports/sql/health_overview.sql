SELECT TIMESTAMP '2025-12-01' AS period_start, TIMESTAMP '2025-12-08' AS period_end, *
FROM (
    SELECT
        count(*) AS turns,
        count(DISTINCT user_name) AS active_users,
        count(*) FILTER (status_code <> 'success') AS failed_turns
    FROM chat_turns
    WHERE day BETWEEN '2025-12-01' AND '2025-12-07'
)
POSITIONAL JOIN (
    SELECT
        coalesce(sum(usage_hours), 0) AS agent_hours,
        coalesce(sum(usage_hours) FILTER (usage_group = 'Extra'), 0) AS overage_hours
    FROM metered_hours
    WHERE day BETWEEN '2025-12-01' AND '2025-12-07'
)
POSITIONAL JOIN (
    SELECT count(*) AS documents_unavailable
    FROM sync_outcomes
    WHERE sync_result = 'UNAVAILABLE' AND event_time::DATE BETWEEN '2025-12-01' AND '2025-12-07'
)
POSITIONAL JOIN (
    SELECT count(*) AS failed_calls
    FROM stored_calls
    WHERE error_code <> 'None' AND event_time::DATE BETWEEN '2025-12-01' AND '2025-12-07'
)
