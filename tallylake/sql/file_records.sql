SELECT
    object_key,
    pieces[2] AS account,
    pieces[4] AS region,
    try_cast(array_to_string(pieces[5:7], '-') AS DATE) AS folder_date,
    generate_subscripts(records, 1)::INT AS position,
    unnest(records) AS record
FROM (
    SELECT
        object_key,
        string_split(object_key, '/') AS pieces,
        json_extract(if(json_valid(body), body, NULL), '$.Records[*]') AS records
    FROM trail_files
)
WHERE pieces[3] = 'CloudTrail'
