SELECT event_name AS operation, error_code, error_message, count(*) AS calls
FROM stored_calls
WHERE error_code NOT IN ('None', '')
GROUP BY ALL
ORDER BY calls DESC, operation NULLS LAST, error_code, error_message
LIMIT 50
