-- Plays per hour and device, without those whose hour had closed when they came.
WITH marked AS (
    SELECT s.*,
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < s.load_no) AS mark
    FROM fact_stream s
)
SELECT date_trunc('hour', stream_timestamp) AS hour_start, device_type, count(*) AS total_streams,
    avg(listen_duration) AS avg_listen_duration
FROM marked
WHERE hour_start + INTERVAL 1 HOUR > coalesce(mark - INTERVAL 24 HOUR, TIMESTAMP '-infinity')
GROUP BY ALL
