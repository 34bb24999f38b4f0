-- Each week's users by whether they played the week before, earlier, or never.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
active AS (
    SELECT DISTINCT user_id, date_trunc('week', stream_timestamp)::DATE AS week
    FROM plays
    WHERE user_id IS NOT NULL
),
classed AS (
    SELECT a.week,
        EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.week < a.week) AS seen_before,
        EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.week = a.week - 7) AS retained,
        NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.week = a.week + 7) AS leaves
    FROM active a
)
SELECT w.week AS week_start, count(c.week) AS active_users,
    count(*) FILTER (NOT seen_before) AS new_users, count(*) FILTER (retained) AS retained_users,
    count(*) FILTER (seen_before AND NOT retained) AS returning_users,
    (SELECT count(*) FROM classed p WHERE p.week = w.week - 7 AND p.leaves) AS lost_users
FROM (SELECT week FROM active UNION SELECT week + 7 FROM active) w
LEFT JOIN classed c ON c.week = w.week
WHERE w.week <= (SELECT max(week) FROM active)
GROUP BY w.week
