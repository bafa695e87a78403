WITH trail AS (
    SELECT
        event_time::DATE AS day,
        count(DISTINCT event_id) AS calls,
        count(DISTINCT event_id) FILTER (is_read_only = 'Yes') AS reads
    FROM trail_calls
    GROUP BY ALL
),
bus AS (
    SELECT event_time::DATE AS day, count(DISTINCT id) AS calls
    FROM workspace_envelopes
    WHERE region = 'us-east-1' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    day,
    coalesce(trail.calls, 0) AS trail_calls,
    coalesce(trail.reads, 0) AS trail_reads,
    coalesce(bus.calls, 0) AS bus_calls,
    bus_calls / trail.calls AS coverage
FROM trail
FULL JOIN bus USING (day)
