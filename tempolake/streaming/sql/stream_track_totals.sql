-- Plays and listening time per track, from each play's newest row.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
)
SELECT track_id, count(*) AS total_streams,
    coalesce(sum(listen_duration), 0)::BIGINT AS total_listen_duration
FROM plays
GROUP BY ALL
