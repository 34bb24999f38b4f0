-- The gold rows that differ once everything changed after 2025-11-01 has been copied again.
WITH source AS (
    SELECT 'dim_user' AS table_name, user_id AS key_id, updated_at AS changed_at, load_no,
        to_json((user_name, country, subscription_type, start_date, end_date))::VARCHAR AS content
    FROM dim_user
    UNION ALL
    SELECT 'dim_artist', artist_id, updated_at, load_no, to_json((artist_name, genre, country))
    FROM dim_artist
    UNION ALL
    SELECT 'dim_track', track_id, updated_at, load_no,
        to_json((track_name, artist_id, album_name, duration_sec, release_date))
    FROM dim_track
    UNION ALL
    SELECT 'dim_date', date_key, calendar_date, load_no,
        to_json((day_num, month_num, year_num, weekday_name))
    FROM dim_date
    UNION ALL
    SELECT 'fact_stream', stream_id, stream_timestamp, load_no,
        to_json((user_id, track_id, date_key, listen_duration, device_type, stream_timestamp))
    FROM fact_stream
),
bronze AS (
    SELECT *, false AS backfilled FROM source c
    WHERE c.changed_at IS NOT NULL AND coalesce(c.changed_at > (
        SELECT max(e.changed_at) FROM source e
        WHERE e.table_name = c.table_name AND e.load_no < c.load_no
    ), true)
    UNION ALL
    SELECT *, true FROM source WHERE changed_at > TIMESTAMP '2025-11-01'
),
silver AS (
    SELECT *, CASE WHEN table_name <> 'fact_stream' THEN changed_at END AS version
    FROM bronze
    WHERE key_id IS NOT NULL
    QUALIFY table_name NOT IN ('dim_user', 'dim_artist')
        OR row_number() OVER (PARTITION BY table_name, key_id ORDER BY backfilled, load_no) = 1
),
gold AS (
    SELECT * FROM silver JOIN (SELECT unnest([false, true]) AS afterwards) ON backfilled <= afterwards
    QUALIFY row_number() OVER (
        PARTITION BY afterwards, table_name, key_id, version ORDER BY changed_at DESC, load_no DESC
    ) = 1
)
SELECT n.table_name, n.key_id, n.changed_at,
    CASE WHEN o.key_id IS NULL THEN 'added' ELSE 'replaced' END AS effect
FROM gold n
LEFT JOIN gold o ON NOT o.afterwards AND o.table_name = n.table_name AND o.key_id = n.key_id
    AND o.version IS NOT DISTINCT FROM n.version
WHERE n.afterwards AND n.content IS DISTINCT FROM o.content
