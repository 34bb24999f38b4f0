-- Rows and key violations of each table after each of its deliveries.
WITH changes AS (
    SELECT 'dim_user' AS table_name, user_id AS id, updated_at AS changed, load_no FROM dim_user
    UNION ALL SELECT 'dim_artist', artist_id, updated_at, load_no FROM dim_artist
    UNION ALL SELECT 'dim_track', track_id, updated_at, load_no FROM dim_track
    UNION ALL SELECT 'dim_date', date_key, calendar_date::TIMESTAMP, load_no FROM dim_date
    UNION ALL SELECT 'fact_stream', stream_id, stream_timestamp, load_no FROM fact_stream
),
loads AS (
    SELECT table_name, load_no, count(*) AS rows_loaded FROM changes GROUP BY ALL
),
stored AS (
    SELECT l.table_name, l.load_no, l.rows_loaded, c.id, count(*) AS copies
    FROM loads l JOIN changes c ON c.table_name = l.table_name AND c.load_no <= l.load_no
    GROUP BY ALL
)
SELECT table_name, load_no, rows_loaded,
    sum(copies)::BIGINT AS rows_total,
    coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
    count(id) AS distinct_keys,
    count(id) FILTER (copies > 1) AS violated_keys
FROM stored
GROUP BY ALL
