-- The keys whose newest row gold lacks, and the last layer that holds a row with the same values.
WITH source AS (
    SELECT 'dim_user' AS table_name, user_id AS key, updated_at AS changed, load_no,
        to_json((user_name, country, subscription_type, start_date, end_date))::VARCHAR AS content
    FROM dim_user
    UNION ALL
    SELECT 'dim_artist', artist_id, updated_at, load_no, to_json((artist_name, genre, country))
    FROM dim_artist
    UNION ALL
    SELECT 'dim_track', track_id, updated_at, load_no,
        to_json((replace(track_name, '-', ' '), artist_id, album_name, duration_sec, release_date))
    FROM dim_track
    UNION ALL
    SELECT 'dim_date', date_key, calendar_date, load_no,
        to_json((day_num, month_num, year_num, weekday_name))
    FROM dim_date
    UNION ALL
    SELECT 'fact_stream', stream_id, stream_timestamp, load_no,
        to_json((user_id, track_id, date_key, listen_duration, device_type))
    FROM fact_stream
),
versions AS (
    SELECT *, concat_ws('|', table_name, key, changed, content) AS version,
        table_name IN ('dim_user', 'dim_artist') AS first_row_only
    FROM source
),
newest AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY table_name, key ORDER BY changed DESC NULLS LAST, load_no DESC) = 1
),
bronze AS (
    FROM versions c
    WHERE c.changed IS NOT NULL AND coalesce(c.changed > (
        SELECT max(e.changed) FROM versions e
        WHERE e.table_name = c.table_name AND e.load_no < c.load_no
    ), true)
),
silver AS (
    FROM bronze
    QUALIFY NOT first_row_only
        OR row_number() OVER (PARTITION BY table_name, key ORDER BY load_no) = 1
),
gold AS (FROM silver WHERE key IS NOT NULL OR NOT first_row_only)
SELECT table_name, key,
    CASE
        WHEN version IN (SELECT version FROM silver) THEN 'silver'
        WHEN version IN (SELECT version FROM bronze) THEN 'bronze'
        ELSE 'source'
    END AS last_layer
FROM newest
WHERE version NOT IN (SELECT version FROM gold)
