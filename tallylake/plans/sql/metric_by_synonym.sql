SELECT
    day,
    subscription_type,
    sum(if(usage_group = 'Extra', usage_hours, 0)) AS overage_hours,
    sum(if(usage_group = 'Included', usage_hours, 0)) AS included_hours,
    DATE '2025-12-01' AS range_start,
    DATE '2025-12-31' AS range_end
FROM metered_hours
WHERE reporting_service = 'RESEARCH' AND day BETWEEN range_start AND range_end
GROUP BY day, subscription_type
