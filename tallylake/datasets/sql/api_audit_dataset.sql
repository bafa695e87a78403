SELECT
    *,
    (error_code = 'None')::INT AS successful_calls,
    1 - successful_calls AS failed_calls,
    1 AS api_calls
FROM stored_calls
