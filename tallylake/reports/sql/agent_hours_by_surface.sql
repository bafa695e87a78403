SELECT reporting_service, usage_group, round(sum(usage_hours), 4) AS hours, count(*) AS records
FROM agent_hours_logs
GROUP BY ALL
ORDER BY hours DESC NULLS LAST
