SELECT * EXCLUDE (errorcode, resources, folder_date, delivered_at)
FROM trail_calls
WHERE folder_date >= DATE '2025-12-13'
