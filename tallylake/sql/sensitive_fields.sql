SELECT table_name, unnest(fields) AS field
FROM (
    VALUES
        ('chat_logs', ['user_message', 'system_text_message']),
        ('feedback_logs', ['feedback_details']),
        ('dlp_logs', ['file_name']),
        (
            'agent_metadata_logs',
            ['magic_builder_query', 'instructions', 'custom_prompt_input', 'welcome_message', 'starter_prompts']
        )
) AS declared (table_name, fields)
