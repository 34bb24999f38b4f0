-- The five most played artists per current country of the listener.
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
counts AS (
    SELECT u.country, a.artist_id, a.artist_name, count(*) AS total_streams,
        count(DISTINCT u.user_id) AS listeners
    FROM plays
    JOIN users u USING (user_id)
    JOIN tracks t USING (track_id)
    JOIN artists a ON a.artist_id = t.artist_id
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY country ORDER BY total_streams DESC, artist_id NULLS FIRST)
        ::INTEGER AS rank
FROM counts
QUALIFY rank <= 5
