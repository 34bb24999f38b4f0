-- Each user's first-delivered plays, cut wherever more than 30 minutes pass.
WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY load_no) = 1
),
flagged AS (
    SELECT *, stream_timestamp > lag(stream_timestamp) OVER (
        PARTITION BY user_id ORDER BY stream_timestamp) + INTERVAL 30 MINUTE AS after_gap
    FROM plays
    WHERE user_id IS NOT NULL AND stream_timestamp IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY stream_timestamp) AS number
    FROM flagged
)
SELECT user_id, min(stream_timestamp) AS session_start, max(stream_timestamp) AS last_play,
    count(*) AS plays, sum(listen_duration)::BIGINT AS total_listen_duration
FROM numbered
GROUP BY user_id, number
