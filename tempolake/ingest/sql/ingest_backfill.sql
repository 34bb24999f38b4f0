-- The incrementally copied plays, and once more all those after the backfill date.
WITH copied AS (
    SELECT s.* FROM fact_stream s
    WHERE s.stream_timestamp > coalesce(
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < s.load_no),
        TIMESTAMP '-infinity')
)
SELECT *, false AS backfilled FROM copied
UNION ALL
SELECT *, true FROM fact_stream WHERE stream_timestamp > TIMESTAMP '2025-12-01 00:00:00'
