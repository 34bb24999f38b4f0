-- Users, plays and listening time per week and first-delivered plan.
WITH users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_no) = 1
)
SELECT year(stream_timestamp)::INTEGER AS year, week(stream_timestamp)::INTEGER AS week,
    subscription_type,
    count(DISTINCT user_id) AS weekly_active_users, count(*) AS total_streams,
    sum(listen_duration)::BIGINT AS total_listen_duration
FROM fact_stream JOIN users USING (user_id)
GROUP BY ALL
