WITH citations AS (
    SELECT
        user_arn,
        unnest(list_distinct(if(json_valid(cited_resource), cited_resource, NULL) ->> '$[*].id')) AS source_id
    FROM chat_logs
)
SELECT
    source_arn,
    consumed_source_size AS bytes_consumed,
    count(source_id) AS citing_turns,
    count(DISTINCT citations.user_arn) AS citing_users
FROM current_sources
LEFT JOIN citations ON source_id = string_split(source_arn, '/')[-1]
WHERE source_arn IS NOT NULL
GROUP BY ALL
