SELECT
    day,
    count(*) AS turns,
    count(DISTINCT user_arn) AS users,
    count(*) FILTER (status_code <> 'success') AS failures
FROM chat_turns
GROUP BY ALL
ORDER BY day DESC
