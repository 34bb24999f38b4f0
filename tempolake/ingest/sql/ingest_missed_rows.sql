-- The plays that don't lie above their delivery's mark.
WITH marked AS (
    SELECT s.*,
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < s.load_no) AS mark
    FROM fact_stream s
),
judged AS (
    SELECT stream_id, load_no, stream_timestamp, mark,
        CASE WHEN stream_timestamp IS NULL THEN 'no_timestamp'
             WHEN stream_timestamp = mark THEN 'at_mark'
             WHEN stream_timestamp < mark THEN 'below_mark' END AS reason
    FROM marked
)
SELECT DISTINCT *, stream_id NOT IN (SELECT stream_id FROM judged WHERE reason IS NULL) AS lost
FROM judged
WHERE reason IS NOT NULL
