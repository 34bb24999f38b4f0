-- The newest row of each play, unless a delete is at least as new.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
)
SELECT * EXCLUDE (load_no) FROM plays p
WHERE NOT EXISTS (
    SELECT 1 FROM stream_delete d
    WHERE d.stream_id = p.stream_id AND d.deleted_at >= p.stream_timestamp)
