SELECT service_resource_arn, count(*) AS records, sum(usage_hours) AS overage_hours
FROM agent_hours_logs
WHERE usage_group = 'Extra'
GROUP BY ALL
