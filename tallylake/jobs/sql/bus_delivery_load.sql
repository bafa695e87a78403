SELECT record ->> 'source' AS source, record ->> 'detail-type' AS detail_type, count(*) AS envelopes
FROM parsed_lines
WHERE folder = 'bus_events' AND record IS NOT NULL
GROUP BY ALL
