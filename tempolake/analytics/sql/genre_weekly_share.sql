-- Each genre's plays, listeners and share per week.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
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
    SELECT date_trunc('week', stream_timestamp)::DATE AS week_start, genre,
        count(*) AS total_streams, count(DISTINCT user_id) AS listeners
    FROM plays LEFT JOIN tracks USING (track_id) LEFT JOIN artists USING (artist_id)
    GROUP BY ALL
)
SELECT *, total_streams / sum(total_streams) OVER (PARTITION BY week_start) AS share FROM counts
