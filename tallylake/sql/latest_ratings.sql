SELECT system_message_id, feedback_type, feedback_reason
FROM answer_ratings
QUALIFY row_number() OVER (
    PARTITION BY system_message_id
    ORDER BY millis DESC, feedback_type DESC NULLS LAST, feedback_reason DESC NULLS LAST
) = 1
