-- Each play with the current rows of its four dimensions.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
users AS (
    SELECT * FROM dim_user
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, load_no DESC) = 1
),
tracks AS (
    SELECT * FROM dim_track
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC, load_no DESC) = 1
),
artists AS (
    SELECT * FROM dim_artist
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY updated_at DESC, load_no DESC) = 1
),
dates AS (
    SELECT * FROM dim_date
    WHERE calendar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY calendar_date DESC, load_no DESC) = 1
)
SELECT p.stream_id, p.stream_timestamp, p.listen_duration, u.country AS user_country,
    u.subscription_type, t.track_name, a.artist_id, a.artist_name, a.genre, d.calendar_date,
    d.weekday_name
FROM plays p
LEFT JOIN users u ON p.user_id = u.user_id
LEFT JOIN tracks t ON p.track_id = t.track_id
LEFT JOIN artists a ON t.artist_id = a.artist_id
LEFT JOIN dates d ON p.date_key = d.date_key
