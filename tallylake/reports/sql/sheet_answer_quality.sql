SELECT
    day,
    message_scope,
    count(*) AS turns,
    count(*) FILTER (status_code = 'success') AS succeeded,
    count(*) FILTER (status_code <> 'success') AS failed,
    count(*) FILTER (cited_resource NOT IN ('', '[]')) AS cited,
    count(*) FILTER (feedback_type = 'Useful') AS rated_useful,
    count(*) FILTER (feedback_type = 'Not Useful') AS rated_not_useful,
    count(*) FILTER (feedback_type IS NULL) AS unrated,
    rated_useful / nullif(rated_useful + rated_not_useful, 0) AS satisfaction
FROM chat_turns
LEFT JOIN latest_ratings USING (system_message_id)
GROUP BY day, message_scope
