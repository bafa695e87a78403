SELECT table_name AS source_table, event_count AS row_count
FROM table_sizes
ORDER BY source_table
