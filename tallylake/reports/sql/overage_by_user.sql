SELECT
    user_name,
    coalesce(sum(usage_hours), 0) AS usage_hours,
    coalesce(sum(usage_hours) FILTER (usage_group = 'Included'), 0) AS included_hours,
    coalesce(sum(usage_hours) FILTER (usage_group = 'Extra'), 0) AS overage_hours,
    count(*) AS records
FROM metered_hours
GROUP BY ALL
ORDER BY usage_hours DESC
