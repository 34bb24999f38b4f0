-- The plays whose timestamp exceeds all those of earlier deliveries.
WITH copied AS (
    SELECT s.* FROM fact_stream s
    WHERE s.stream_timestamp > coalesce(
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < s.load_no),
        TIMESTAMP '-infinity')
)
SELECT * FROM copied
