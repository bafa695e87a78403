WITH visits AS (
    SELECT DISTINCT user_name, day AS visited_on FROM chat_turns
),
first_visits AS (
    SELECT min(visited_on) AS visited_on FROM visits GROUP BY user_name
)
SELECT
    day,
    (SELECT count(DISTINCT user_name) FROM visits WHERE visited_on = day) AS active_1d,
    (SELECT count(DISTINCT user_name) FROM visits WHERE visited_on BETWEEN day - 6 AND day) AS active_7d,
    (SELECT count(DISTINCT user_name) FROM visits WHERE visited_on BETWEEN day - 29 AND day) AS active_30d,
    (SELECT count(*) FROM first_visits WHERE visited_on = day) AS new_users
FROM (SELECT DATE '2025-11-10' + range::INT AS day FROM range(63))
