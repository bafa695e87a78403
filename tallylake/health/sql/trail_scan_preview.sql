WITH folders AS (
    SELECT
        DATE '2025-12-13' + range::INT AS folder_date,
        strftime(folder_date, 'AWSLogs/000011112222/CloudTrail/us-east-1/%Y/%m/%d/') AS folder
    FROM range(31)
)
SELECT folder_date, folder, count(object_key) AS files, coalesce(sum(strlen(body)), 0)::BIGINT AS bytes
FROM folders
LEFT JOIN trail_files ON starts_with(object_key, folder)
GROUP BY ALL
