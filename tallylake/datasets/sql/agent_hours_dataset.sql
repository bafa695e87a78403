SELECT
    user_name,
    subscription_type,
    reporting_service,
    usage_group,
    usage_hours,
    if(usage_group = 'Extra', usage_hours, 0) AS overage_hours,
    if(usage_group = 'Included', usage_hours, 0) AS included_hours,
    service_resource_arn,
    event_time
FROM metered_hours
