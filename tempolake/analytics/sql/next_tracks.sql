-- The five most frequent successors of each track.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
steps AS (
    SELECT user_id, track_id, lead(track_id) OVER in_order AS next_track_id
    FROM plays
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY stream_timestamp, stream_id)
    QUALIFY next_track_id <> track_id
        AND lead(stream_timestamp) OVER in_order <= stream_timestamp + INTERVAL 30 MINUTE
),
counts AS (
    SELECT track_id, next_track_id, count(*) AS transitions, count(DISTINCT user_id) AS listeners
    FROM steps
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id NULLS FIRST)
        ::INTEGER AS rank
FROM counts
QUALIFY rank <= 5
