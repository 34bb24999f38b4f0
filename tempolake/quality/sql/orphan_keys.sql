-- The keys in use that their dimension lacks.
WITH orphans AS (
    SELECT 'fact_stream.user_id' AS reference, user_id AS missing_key, stream_id AS id, load_no
    FROM fact_stream ANTI JOIN dim_user USING (user_id)
    UNION ALL SELECT 'fact_stream.track_id', track_id, stream_id, load_no
    FROM fact_stream ANTI JOIN dim_track USING (track_id)
    UNION ALL SELECT 'fact_stream.date_key', date_key, stream_id, load_no
    FROM fact_stream ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'dim_track.artist_id', artist_id, track_id, load_no
    FROM dim_track ANTI JOIN dim_artist USING (artist_id)
)
SELECT reference, missing_key, count(*) AS referring_rows, count(DISTINCT id) AS referring_keys,
    min(load_no) AS first_load
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
