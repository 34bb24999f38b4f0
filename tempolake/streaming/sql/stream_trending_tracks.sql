-- The top five tracks of every seven-day window, from first deliveries.
WITH plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY load_no) = 1
),
windowed AS (
    SELECT stream_timestamp::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, track_id
    FROM plays
    WHERE stream_timestamp IS NOT NULL AND track_id IS NOT NULL
),
counts AS (
    SELECT window_start, track_id, count(*) AS total_streams FROM windowed GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY window_start ORDER BY total_streams DESC, track_id NULLS FIRST)
        ::INTEGER AS rank
FROM counts
QUALIFY rank <= 5
