-- The share of a track that is heard, per class of length and device.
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
)
SELECT CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec <= 300 THEN 'medium'
            ELSE 'high' END AS durationFlag,
    device_type, count(*) AS plays, count(*) FILTER (listen_duration >= duration_sec) AS completed,
    avg(least(listen_duration / duration_sec, 1)) AS avg_completion
FROM plays JOIN tracks USING (track_id)
WHERE listen_duration >= 0 AND duration_sec > 0
GROUP BY ALL
