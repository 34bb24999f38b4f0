-- The rows that each refresh appends to each silver table.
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
kept AS (
    SELECT * FROM changes
    QUALIFY table_name NOT IN ('dim_user', 'dim_artist')
        OR row_number() OVER (PARTITION BY table_name, id ORDER BY load_no) = 1
)
SELECT r.table_name, r.load_no,
    count(*) FILTER (k.load_no = r.load_no) AS rows_appended,
    count(*) FILTER (k.load_no <= r.load_no) AS rows_total,
    CASE r.table_name
        WHEN 'dim_user' THEN
            'user_id,user_name,country,subscription_type,start_date,end_date,updated_at,load_no'
        WHEN 'dim_artist' THEN 'artist_id,artist_name,genre,country,updated_at,load_no'
        WHEN 'dim_track' THEN 'track_id,track_name,artist_id,album_name,duration_sec,'
            || 'release_date,updated_at,load_no,durationFlag'
        WHEN 'dim_date' THEN
            'date_key,calendar_date,day_num,month_num,year_num,weekday_name,load_no'
        ELSE 'stream_id,user_id,track_id,date_key,listen_duration,device_type,'
            || 'stream_timestamp,load_no'
    END AS column_names
FROM runs r LEFT JOIN kept k USING (table_name)
GROUP BY r.table_name, r.load_no
