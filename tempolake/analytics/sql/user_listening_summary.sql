-- Each listener's totals and most played track.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
favorites AS (
    SELECT user_id, track_id AS top_track_id
    FROM plays
    WHERE track_id IS NOT NULL
    GROUP BY user_id, track_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id) = 1
)
SELECT user_id, count(*) AS total_streams, sum(listen_duration)::BIGINT AS total_listen_duration,
    count(DISTINCT track_id) AS distinct_tracks,
    count(DISTINCT stream_timestamp::DATE) AS active_days,
    min(stream_timestamp) AS first_play, max(stream_timestamp) AS last_play, top_track_id
FROM plays LEFT JOIN favorites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
