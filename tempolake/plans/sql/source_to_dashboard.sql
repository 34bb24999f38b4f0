-- The weekly summary of the plays and users that pass the high-water marks.
WITH plays AS (
    SELECT s.* FROM fact_stream s
    WHERE s.stream_timestamp > coalesce(
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < s.load_no),
        TIMESTAMP '-infinity')
),
bronze_users AS (
    SELECT s.* FROM dim_user s
    WHERE s.updated_at > coalesce(
        (SELECT max(e.updated_at) FROM dim_user e WHERE e.load_no < s.load_no),
        TIMESTAMP '-infinity')
),
users AS (
    SELECT * FROM bronze_users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_no) = 1
),
summary AS (
    SELECT year(stream_timestamp)::INTEGER AS year, week(stream_timestamp)::INTEGER AS week,
        subscription_type,
        count(DISTINCT user_id) AS weekly_active_users, count(*) AS total_streams,
        sum(listen_duration)::BIGINT AS total_listen_duration
    FROM plays JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (ORDER BY week, subscription_type NULLS FIRST, year)::INTEGER AS position
FROM summary
