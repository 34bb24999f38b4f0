-- The five most played tracks per week over the last 29 dates.
WITH counts AS (
    SELECT year(stream_timestamp)::INTEGER AS year, week(stream_timestamp)::INTEGER AS week,
        track_id, count(*) AS total_streams
    FROM fact_stream
    WHERE stream_timestamp >= (SELECT max(stream_timestamp)::DATE - 28 FROM fact_stream)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY year, week ORDER BY total_streams DESC, track_id NULLS FIRST)
        ::INTEGER AS rank
FROM counts
QUALIFY rank <= 5
