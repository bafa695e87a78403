WITH first_deliveries AS (
    SELECT * FROM trail_calls QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at) = 1
),
accesses AS (
    SELECT *, unnest(resources).arn AS asset_arn FROM first_deliveries
)
SELECT
    asset_arn,
    actor,
    count(DISTINCT event_id) FILTER (is_read_only = 'Yes') AS read_calls,
    count(DISTINCT event_id) FILTER (is_read_only = 'No') AS change_calls,
    count(DISTINCT event_id) FILTER (errorcode <> '') AS failed_calls,
    max(event_time) AS last_access
FROM accesses
WHERE asset_arn IS NOT NULL
GROUP BY ALL
