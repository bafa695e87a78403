SELECT * EXCLUDE (errorcode, resources, folder_date, delivered_at)
FROM trail_calls
WHERE folder_date >= DATE '2026-01-10'
    AND event_time >= TIMESTAMP '2026-01-11 21:00:00'
    AND delivered_at <= TIMESTAMP '2026-01-12 00:00:00'
