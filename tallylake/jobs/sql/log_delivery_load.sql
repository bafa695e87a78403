WITH loaded AS (
    SELECT
        line_id,
        CASE
            WHEN json_type(record, 'log_type') = 'VARCHAR' THEN record ->> 'log_type'
            WHEN json_type(record, 'logType') = 'VARCHAR' THEN record ->> 'logType'
        END AS log_type,
        CASE
            WHEN json_type(record, 'account_id') = 'VARCHAR' THEN record ->> 'account_id'
            WHEN json_type(record, 'accountId') = 'VARCHAR' THEN record ->> 'accountId'
        END AS account_id
    FROM parsed_lines
    WHERE outcome = 'loaded'
)
SELECT line_id, folder AS log_table, outcome, event_time, log_type, account_id
FROM parsed_lines
LEFT JOIN loaded USING (line_id)
WHERE folder IN (SELECT table_name FROM log_names)
