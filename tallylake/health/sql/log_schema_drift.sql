WITH declared AS (
    SELECT
        table_name AS log_table,
        CASE column_name WHEN 'logtype' THEN 'logType' WHEN 'accountid' THEN 'accountId' ELSE column_name END AS field
    FROM information_schema.columns
    WHERE column_name <> 'delivered_at'
),
sent AS (
    SELECT folder AS log_table, unnest(list_distinct(json_keys(record))) AS field, delivered_at
    FROM parsed_lines
    WHERE folder IN (SELECT table_name FROM log_names)
)
SELECT log_table, field, count(*) AS lines, min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
FROM sent
ANTI JOIN declared USING (log_table, field)
GROUP BY ALL
