-- Weekly plays and listening time, from all rows and from each play's newest row.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
both_layers AS (
    SELECT *, true AS staged FROM fact_stream UNION ALL SELECT *, false FROM plays
)
SELECT date_trunc('week', stream_timestamp)::DATE AS week_start,
    count(*) FILTER (staged) AS staged_streams,
    coalesce(sum(listen_duration) FILTER (staged), 0)::BIGINT AS staged_duration,
    count(*) FILTER (NOT staged) AS gold_streams,
    coalesce(sum(listen_duration) FILTER (NOT staged), 0)::BIGINT AS gold_duration,
    staged_streams - gold_streams AS excess_streams
FROM both_layers
GROUP BY week_start
