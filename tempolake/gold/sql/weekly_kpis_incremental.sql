-- The weekly KPIs recomputed in full after each delivery, keeping the groups that changed.
WITH users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_no) = 1
),
loads AS (
    SELECT load_no FROM fact_stream UNION SELECT load_no FROM dim_user
),
recomputed AS (
    SELECT l.load_no,
        year(stream_timestamp)::INTEGER AS year, week(stream_timestamp)::INTEGER AS week,
        subscription_type,
        count(DISTINCT user_id) AS weekly_active_users, count(*) AS total_streams,
        sum(listen_duration)::BIGINT AS total_listen_duration
    FROM fact_stream f
    JOIN users u USING (user_id)
    JOIN loads l ON l.load_no >= greatest(f.load_no, u.load_no)
    GROUP BY ALL
)
SELECT *, row_number() OVER same_group > 1 AS restated
FROM recomputed
WINDOW same_group AS (PARTITION BY year, week, subscription_type ORDER BY load_no)
QUALIFY [weekly_active_users, total_streams, total_listen_duration] IS DISTINCT FROM
    lag([weekly_active_users, total_streams, total_listen_duration]) OVER same_group
