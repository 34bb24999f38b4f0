-- The play rows with at least one fault.
WITH checked AS (
    SELECT f.*, concat_ws(',',
        CASE WHEN stream_timestamp IS NULL THEN 'no_timestamp' END,
        CASE WHEN listen_duration IS NULL OR listen_duration < 0 THEN 'bad_duration' END,
        CASE WHEN NOT EXISTS (FROM dim_user WHERE user_id = f.user_id) THEN 'unknown_user' END,
        CASE WHEN NOT EXISTS (FROM dim_track WHERE track_id = f.track_id) THEN 'unknown_track' END,
        CASE WHEN NOT EXISTS (FROM dim_date WHERE date_key = f.date_key) THEN 'unknown_date' END
    ) AS faults
    FROM fact_stream f
)
SELECT * FROM checked WHERE faults <> ''
