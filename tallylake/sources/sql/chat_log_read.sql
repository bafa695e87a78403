SELECT
    line_id,
    record ->> 'user_arn' AS user_arn,
    record ->> 'user_type' AS user_type,
    record ->> 'status_code' AS status_code,
    record ->> 'conversation_id' AS conversation_id,
    record ->> 'system_message_id' AS system_message_id,
    record ->> 'message_scope' AS message_scope,
    record ->> 'user_message_id' AS user_message_id,
    record ->> 'agent_id' AS agent_id,
    record ->> 'flow_id' AS flow_id,
    record ->> 'user_selected_resources' AS user_selected_resources,
    record ->> 'action_connectors' AS action_connectors,
    record ->> 'cited_resource' AS cited_resource,
    record ->> 'file_attachment' AS file_attachment,
    record ->> 'resource_arn' AS resource_arn,
    event_timestamp,
    coalesce(record ->> 'logType', record ->> 'log_type') AS logtype,
    coalesce(record ->> 'accountId', record ->> 'account_id') AS accountid
FROM parsed_lines
WHERE folder = 'chat_logs' AND record IS NOT NULL
