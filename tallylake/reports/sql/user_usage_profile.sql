WITH asking AS (
    SELECT user_name, count(*) AS turns, count(DISTINCT day) AS active_days FROM chat_turns GROUP BY ALL
),
rating AS (
    SELECT user_name, count(*) AS ratings FROM answer_ratings GROUP BY ALL
),
spending AS (
    SELECT
        user_name,
        sum(usage_hours) AS agent_hours,
        sum(usage_hours) FILTER (usage_group = 'Extra') AS overage_hours
    FROM metered_hours
    GROUP BY ALL
),
uploading AS (
    SELECT user_name, count(*) FILTER (event_type = 'DLP_FILE_BLOCKED') AS blocked_files
    FROM dlp_events
    GROUP BY ALL
)
SELECT
    user_name,
    coalesce(turns, 0) AS turns,
    coalesce(active_days, 0) AS active_days,
    coalesce(ratings, 0) AS ratings,
    coalesce(agent_hours, 0) AS agent_hours,
    coalesce(overage_hours, 0) AS overage_hours,
    coalesce(blocked_files, 0) AS blocked_files
FROM asking
FULL JOIN rating USING (user_name)
FULL JOIN spending USING (user_name)
FULL JOIN uploading USING (user_name)
