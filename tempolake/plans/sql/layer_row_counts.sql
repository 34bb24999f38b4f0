-- Each table's rows in every layer.
WITH changes AS (
    SELECT 'dim_user' AS table_name, user_id AS id, updated_at AS changed, load_no FROM dim_user
    UNION ALL SELECT 'dim_artist', artist_id, updated_at, load_no FROM dim_artist
    UNION ALL SELECT 'dim_track', track_id, updated_at, load_no FROM dim_track
    UNION ALL SELECT 'dim_date', date_key, calendar_date::TIMESTAMP, load_no FROM dim_date
    UNION ALL SELECT 'fact_stream', stream_id, stream_timestamp, load_no FROM fact_stream
),
names AS (
    SELECT unnest(['dim_user', 'dim_artist', 'dim_track', 'dim_date', 'fact_stream']) AS table_name
),
bronze AS (
    SELECT c.* FROM changes c
    WHERE c.changed > coalesce(
        (SELECT max(e.changed) FROM changes e
         WHERE e.table_name = c.table_name AND e.load_no < c.load_no),
        TIMESTAMP '-infinity')
),
silver AS (
    SELECT * FROM bronze
    QUALIFY table_name NOT IN ('dim_user', 'dim_artist')
        OR row_number() OVER (PARTITION BY table_name, id ORDER BY load_no) = 1
),
gold AS (
    SELECT DISTINCT table_name, id, CASE WHEN table_name <> 'fact_stream' THEN changed END
    FROM silver
    WHERE id IS NOT NULL
)
SELECT n.table_name,
    (SELECT count(*) FROM changes WHERE table_name = n.table_name) AS source_rows,
    (SELECT count(*) FROM bronze WHERE table_name = n.table_name) AS bronze_rows,
    (SELECT count(*) FROM silver WHERE table_name = n.table_name) AS silver_rows,
    (SELECT count(id) FROM silver WHERE table_name = n.table_name) AS staging_rows,
    (SELECT count(*) FROM gold WHERE table_name = n.table_name) AS gold_rows,
    (SELECT count(*) - count(DISTINCT id) FROM gold WHERE table_name = n.table_name) AS closed_rows
FROM names n
