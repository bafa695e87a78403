SELECT is_read_only, operation_kind, count(*) AS calls, count(*) / (SELECT count(*) FROM stored_calls) AS share
FROM stored_calls
GROUP BY is_read_only, operation_kind
