SELECT folder AS log_table, event_time::DATE AS day, count(*) AS lines
FROM parsed_lines
WHERE folder IN (SELECT table_name FROM log_names)
GROUP BY ALL
