-- Each distinct play row that came within 72 hours of its delivery's mark, once.
WITH marked AS (
    SELECT s.*,
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < s.load_no) AS mark
    FROM fact_stream s
)
SELECT * EXCLUDE (load_no, mark), min(load_no) AS load_no
FROM marked
WHERE stream_timestamp > coalesce(mark - INTERVAL 72 HOUR, TIMESTAMP '-infinity')
GROUP BY ALL
