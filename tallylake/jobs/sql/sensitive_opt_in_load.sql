SELECT line_id, folder AS log_table, field, record ->> field AS content
FROM parsed_lines
JOIN sensitive_fields ON table_name = folder
WHERE content IS NOT NULL
