SELECT
    system_message_id,
    turn.agent_id,
    turn.status_code,
    turn.event_time AS turn_time,
    rating.feedback_type,
    rating.feedback_reason,
    rating.event_time AS rating_time
FROM chat_turns AS turn
JOIN answer_ratings AS rating USING (system_message_id)
WHERE rating_time BETWEEN turn_time - INTERVAL 7 DAY AND turn_time + INTERVAL 7 DAY
