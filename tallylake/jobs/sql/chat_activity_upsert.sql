WITH answers AS (
    SELECT
        system_message_id,
        min(event_time) AS time_now,
        min(event_time) FILTER (delivered_at < TIMESTAMPTZ '2025-12-18 15:00:00+00') AS time_before
    FROM chat_turns
    WHERE system_message_id IS NOT NULL
    GROUP BY ALL
),
verdicts AS (
    SELECT
        system_message_id,
        last(feedback_type ORDER BY millis, feedback_type NULLS FIRST) AS verdict_now,
        last(feedback_type ORDER BY millis, feedback_type NULLS FIRST)
            FILTER (delivered_at < TIMESTAMPTZ '2025-12-18 15:00:00+00') AS verdict_before
    FROM answer_ratings
    GROUP BY ALL
)
SELECT
    system_message_id,
    time_now AS event_time,
    coalesce(verdict_now, 'Not rated') AS feedback_type,
    CASE
        WHEN time_before IS NULL THEN 'inserted'
        WHEN time_before <> time_now OR coalesce(verdict_before, 'Not rated') <> feedback_type THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM answers
LEFT JOIN verdicts USING (system_message_id)
