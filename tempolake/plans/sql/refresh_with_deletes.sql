-- After each delivery, the weekly summary of the copied plays and users that no notice has ended.
WITH runs AS (
    SELECT load_no AS run FROM dim_user UNION SELECT load_no FROM fact_stream
    UNION SELECT load_no FROM user_delete UNION SELECT load_no FROM stream_delete
),
users AS (
    SELECT run, s.* FROM dim_user s JOIN runs ON s.load_no <= run
    WHERE s.updated_at > coalesce(
        (SELECT max(e.updated_at) FROM dim_user e WHERE e.load_no < s.load_no),
        TIMESTAMP '-infinity')
    QUALIFY row_number() OVER (PARTITION BY run, user_id ORDER BY updated_at DESC) = 1
),
plays AS (
    SELECT run, s.* FROM fact_stream s JOIN runs ON s.load_no <= run
    WHERE s.stream_timestamp > coalesce(
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < s.load_no),
        TIMESTAMP '-infinity')
    QUALIFY row_number() OVER (PARTITION BY run, stream_id ORDER BY stream_timestamp DESC) = 1
)
SELECT p.run AS load_no, year(stream_timestamp)::INTEGER AS year,
    week(stream_timestamp)::INTEGER AS week, subscription_type,
    count(DISTINCT p.user_id) AS weekly_active_users, count(*) AS total_streams,
    sum(listen_duration)::BIGINT AS total_listen_duration
FROM plays p JOIN users u ON p.run = u.run AND p.user_id = u.user_id
WHERE NOT EXISTS (
        FROM user_delete d
        WHERE d.user_id = u.user_id AND d.load_no <= u.run AND d.deleted_at >= u.updated_at)
    AND NOT EXISTS (
        FROM stream_delete d
        WHERE d.stream_id = p.stream_id AND d.load_no <= p.run AND d.deleted_at >= stream_timestamp)
GROUP BY ALL
