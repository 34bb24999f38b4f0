-- The weekly top five, with the rank a week before and the weeks on the chart.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
counts AS (
    SELECT date_trunc('week', stream_timestamp)::DATE AS week_start, track_id,
        count(*) AS total_streams
    FROM plays
    WHERE track_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY week_start ORDER BY total_streams DESC, track_id NULLS FIRST)
            ::INTEGER AS rank
    FROM counts
)
SELECT r.*, p.rank AS previous_rank,
    count(*) OVER (PARTITION BY r.track_id ORDER BY r.week_start)::INTEGER AS weeks_on_chart
FROM ranked r LEFT JOIN ranked p ON p.track_id = r.track_id AND p.week_start = r.week_start - 7
WHERE r.rank <= 5
