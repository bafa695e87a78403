SELECT
    feedback_type,
    if(feedback_reason <> '', feedback_reason, '(none given)') AS feedback_reason,
    count(*) AS ratings
FROM feedback_logs
GROUP BY ALL
ORDER BY ratings DESC
