SELECT
    day,
    reporting_service,
    subscription_type,
    coalesce(sum(usage_hours), 0) AS usage_hours,
    coalesce(sum(usage_hours) FILTER (usage_group = 'Included'), 0) AS included_hours,
    coalesce(sum(usage_hours) FILTER (usage_group = 'Extra'), 0) AS overage_hours,
    count(DISTINCT user_name) AS users
FROM metered_hours
GROUP BY ALL
