-- The number of rows in each gold table.
WITH matched AS (
    SELECT * FROM fact_stream JOIN dim_user USING (user_id)
),
recent AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp >= (SELECT max(stream_timestamp)::DATE - 28 FROM fact_stream)
)
SELECT 'dimuser_staging' AS table_name, count(user_id) AS row_count FROM dim_user
UNION ALL SELECT 'dimartist_staging', count(artist_id) FROM dim_artist
UNION ALL SELECT 'dimtrack_staging', count(*) FROM dim_track
UNION ALL SELECT 'dimdate_staging', count(*) FROM dim_date
UNION ALL SELECT 'factstream_staging', count(*) FROM fact_stream
UNION ALL SELECT 'dimuser', count(DISTINCT (user_id, updated_at)) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
UNION ALL SELECT 'dimartist', count(DISTINCT (artist_id, updated_at)) FROM dim_artist
    WHERE artist_id IS NOT NULL AND updated_at IS NOT NULL
UNION ALL SELECT 'dimtrack', count(DISTINCT (track_id, updated_at)) FROM dim_track
    WHERE updated_at IS NOT NULL
UNION ALL SELECT 'dimdate', count(DISTINCT (date_key, calendar_date)) FROM dim_date
    WHERE calendar_date IS NOT NULL
UNION ALL SELECT 'factstream', count(DISTINCT stream_id) FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
UNION ALL SELECT 'user_weekly_kpis', count(*) FROM (
    SELECT DISTINCT year(stream_timestamp), week(stream_timestamp), subscription_type FROM matched)
UNION ALL SELECT 'top_tracks_per_country', coalesce(sum(least(tracks, 5)), 0)::BIGINT FROM (
    SELECT count(DISTINCT [track_id]) AS tracks FROM matched GROUP BY country)
UNION ALL SELECT 'most_streamed_tracks_per_week', coalesce(sum(least(tracks, 5)), 0)::BIGINT FROM (
    SELECT count(DISTINCT [track_id]) AS tracks FROM recent
    GROUP BY year(stream_timestamp), week(stream_timestamp))
UNION ALL SELECT 'avg_listen_duration_per_device', count(DISTINCT [device_type]) FROM fact_stream
