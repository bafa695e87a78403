WITH matches AS (
    SELECT (SELECT count(*) FROM feedback_logs WHERE system_message_id = turn.system_message_id) AS found
    FROM chat_logs AS turn
)
SELECT
    count(*) AS turns,
    (SELECT count(*) FROM feedback_logs) AS ratings,
    (SELECT count(*) FROM chat_logs LEFT JOIN feedback_logs USING (system_message_id)) AS dataset_rows,
    count(*) FILTER (found >= 1) AS rated_turns,
    count(*) FILTER (found >= 2) AS multiply_rated_turns,
    (SELECT count(*) FROM feedback_logs ANTI JOIN chat_logs USING (system_message_id)) AS orphan_ratings
FROM matches
