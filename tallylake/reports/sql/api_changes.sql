SELECT event_name AS operation, actor, if(error_code <> '', error_code, 'None') AS error_code, count(*) AS calls
FROM stored_calls
WHERE NOT regexp_matches(event_name, '^(Describe|List|Search|Get)')
GROUP BY ALL
ORDER BY calls DESC, operation, actor, error_code
LIMIT 50
