-- Each table's mark before and after each run, and the rows between the two.
WITH changes AS (
    SELECT 'dim_user' AS table_name, user_id AS id, updated_at AS changed, load_no FROM dim_user
    UNION ALL SELECT 'dim_artist', artist_id, updated_at, load_no FROM dim_artist
    UNION ALL SELECT 'dim_track', track_id, updated_at, load_no FROM dim_track
    UNION ALL SELECT 'dim_date', date_key, calendar_date::TIMESTAMP, load_no FROM dim_date
    UNION ALL SELECT 'fact_stream', stream_id, stream_timestamp, load_no FROM fact_stream
),
runs AS (
    SELECT load_no,
        unnest(['dim_user', 'dim_artist', 'dim_track', 'dim_date', 'fact_stream']) AS table_name
    FROM (SELECT DISTINCT load_no FROM changes)
),
marks AS (
    SELECT r.table_name, r.load_no,
        max(c.changed) FILTER (c.load_no < r.load_no) AS old_mark,
        max(c.changed) FILTER (c.load_no <= r.load_no) AS new_mark
    FROM runs r LEFT JOIN changes c USING (table_name)
    GROUP BY ALL
)
SELECT table_name, load_no,
    count(changed) FILTER (old_mark IS NULL OR changed > old_mark) AS rows_copied,
    old_mark, new_mark, rows_copied > 0 AS load_written
FROM marks LEFT JOIN changes USING (table_name, load_no)
GROUP BY table_name, load_no, old_mark, new_mark
