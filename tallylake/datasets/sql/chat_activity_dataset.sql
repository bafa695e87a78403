SELECT
    conversation_id,
    user_message_id,
    system_message_id,
    user_name,
    user_type,
    status_code,
    message_scope,
    agent_id,
    if(flow_id <> '-', flow_id, 'Not a flow') AS flow_id,
    if(cited_resource NOT IN ('', '[]'), 'Yes', 'No') AS answer_cited_sources,
    if(file_attachment NOT IN ('', '[]'), 'Yes', 'No') AS had_attachment,
    coalesce(verdict, 'Not rated') AS feedback_type,
    coalesce(reason, 'None') AS feedback_reason,
    (verdict IS NOT NULL)::INT AS was_rated,
    if(verdict = 'Useful', 1, 0) AS rated_useful,
    if(verdict = 'Not Useful', 1, 0) AS rated_not_useful,
    if(status_code = 'success', 1, 0) AS succeeded,
    if(status_code <> 'success', 1, 0) AS failed,
    1 AS turns,
    event_time
FROM chat_turns
LEFT JOIN (
    SELECT system_message_id, feedback_type AS verdict, feedback_reason AS reason FROM feedback_logs
) USING (system_message_id)
