WITH sent AS (
    SELECT 'chat_logs' AS table_name, 'status_code' AS field, status_code AS value, event_time FROM chat_turns
    UNION ALL SELECT 'chat_logs', 'message_scope', message_scope, event_time FROM chat_turns
    UNION ALL SELECT 'feedback_logs', 'feedback_type', feedback_type, event_time FROM answer_ratings
    UNION ALL SELECT 'agent_hours_logs', 'subscription_type', subscription_type, event_time FROM metered_hours
    UNION ALL SELECT 'agent_hours_logs', 'reporting_service', reporting_service, event_time FROM metered_hours
    UNION ALL SELECT 'agent_hours_logs', 'usage_group', usage_group, event_time FROM metered_hours
    UNION ALL SELECT 'agent_metadata_logs', 'event_name', event_name, event_time FROM agent_changes
    UNION ALL SELECT 'index_usage_logs', 'source_type', source_type, event_time FROM size_reports
    UNION ALL SELECT 'kb_file_sync_logs', 'document_status', document_status, event_time FROM sync_outcomes
    UNION ALL SELECT 'kb_file_sync_logs', 'sync_result', sync_result, event_time FROM sync_outcomes
    UNION ALL SELECT 'dlp_logs', 'event_type', event_type, event_time FROM dlp_events
    UNION ALL SELECT 'dlp_logs', 'policy_action', policy_action, event_time FROM dlp_events
    UNION ALL SELECT 'dlp_logs', 'status', status, event_time FROM dlp_events
),
documented (field, listed) AS (
    VALUES
        ('status_code', ['success', 'request_blocked', 'no_answer_found']),
        ('message_scope', ['all_resources', 'specific_resources', 'no_resources']),
        ('feedback_type', ['Useful', 'Not Useful']),
        ('subscription_type', ['ENTERPRISE', 'PROFESSIONAL']),
        ('reporting_service', ['FLOW', 'AUTOMATION', 'RESEARCH']),
        ('usage_group', ['Included', 'Extra']),
        ('event_name', ['CreateAgent', 'UpdateAgent', 'UpdateAgentPermissions', 'DeleteAgent']),
        ('source_type', ['SPACE', 'KB']),
        ('document_status', ['ADDED', 'MODIFIED', 'UNMODIFIED', 'DELETED', 'SKIPPED', 'FAILED']),
        ('sync_result', ['AVAILABLE', 'UNAVAILABLE']),
        (
            'event_type',
            [
                'DLP_FILE_BLOCKED', 'DLP_FILE_WARNED', 'DLP_INSPECTION_FAILED',
                'DLP_SETTING_CREATED', 'DLP_SETTING_UPDATED', 'DLP_SETTING_DELETED'
            ]
        ),
        ('policy_action', ['BLOCK', 'WARN']),
        ('status', ['ACTIVE', 'INACTIVE'])
)
SELECT
    table_name,
    field,
    value,
    list_filter(listed, lambda known: lower(known) = lower(trim(value)))[1] AS resembles,
    count(*) AS row_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM sent
JOIN documented USING (field)
WHERE NOT list_contains(listed, value)
GROUP BY ALL
