SELECT table_name, row_count, event_count, if(row_count > 0, 'ok', 'empty') AS status
FROM table_sizes
