SELECT event_name AS operation, actor, count(*) AS calls
FROM stored_calls
WHERE is_read_only = 'Yes'
GROUP BY ALL
ORDER BY calls DESC, operation NULLS LAST, actor
LIMIT 50
