-- Users, plays and listening time per ISO week and plan held at the time of the play.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
user_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no DESC) = 1
)
SELECT isoyear(stream_timestamp)::INTEGER AS iso_year, week(stream_timestamp)::INTEGER AS week,
    subscription_type, count(DISTINCT p.user_id) AS weekly_active_users, count(*) AS total_streams,
    sum(listen_duration)::BIGINT AS total_listen_duration
FROM plays p
ASOF JOIN user_versions u ON p.user_id = u.user_id AND p.stream_timestamp >= u.updated_at
GROUP BY ALL
