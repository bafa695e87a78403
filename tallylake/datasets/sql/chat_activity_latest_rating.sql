SELECT
    user_message_id,
    system_message_id,
    user_name,
    agent_id,
    status_code,
    event_time,
    coalesce(feedback_type, 'Not rated') AS feedback_type,
    coalesce(feedback_reason, 'None') AS feedback_reason,
    (rating.feedback_type IS NOT NULL)::INT AS was_rated,
    if(rating.feedback_type = 'Useful', 1, 0) AS rated_useful,
    if(rating.feedback_type = 'Not Useful', 1, 0) AS rated_not_useful
FROM chat_turns
LEFT JOIN latest_ratings AS rating USING (system_message_id)
