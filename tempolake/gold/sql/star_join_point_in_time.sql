-- Each play with the user and track versions of its moment.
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
),
track_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_track
    WHERE track_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY load_no DESC) = 1
)
SELECT p.stream_id, p.stream_timestamp, p.user_id, p.track_id,
    u.updated_at AS user_version_at, u.country, u.subscription_type,
    t.updated_at AS track_version_at, t.artist_id, t.duration_sec
FROM plays p
ASOF LEFT JOIN user_versions u ON p.user_id = u.user_id AND p.stream_timestamp >= u.updated_at
ASOF LEFT JOIN track_versions t ON p.track_id = t.track_id AND p.stream_timestamp >= t.updated_at
