SELECT string_split(user_arn, '/')[-1] AS user_name, user_type, count(*) AS turns
FROM chat_logs
GROUP BY ALL
ORDER BY turns DESC, user_name NULLS LAST, user_type NULLS LAST
LIMIT 25
