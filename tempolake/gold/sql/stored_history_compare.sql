-- What changed for each user, artist and track in December 2025.
WITH changes AS (
    SELECT 'dim_user' AS table_name, user_id AS key_id, updated_at, load_no,
        ['country', 'end_date', 'start_date', 'subscription_type', 'user_name'] AS names,
        [country, end_date::VARCHAR, start_date::VARCHAR, subscription_type, user_name] AS texts
    FROM dim_user
    UNION ALL
    SELECT 'dim_artist', artist_id, updated_at, load_no,
        ['artist_name', 'country', 'genre'], [artist_name, country, genre]
    FROM dim_artist
    UNION ALL
    SELECT 'dim_track', track_id, updated_at, load_no,
        ['album_name', 'artist_id', 'duration_sec', 'release_date', 'track_name'],
        [album_name, artist_id::VARCHAR, duration_sec::VARCHAR, release_date::VARCHAR, track_name]
    FROM dim_track
),
versions AS (
    FROM changes
    WHERE key_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, key_id, updated_at ORDER BY load_no DESC) = 1
),
placed AS (
    SELECT *, lead(updated_at) OVER own AS ended_at, row_number() OVER own AS nth
    FROM versions
    WINDOW own AS (PARTITION BY table_name, key_id ORDER BY updated_at)
),
in_force AS (
    FROM placed
    JOIN (SELECT unnest([TIMESTAMP '2025-12-01', TIMESTAMP '2026-01-01']) AS moment)
        ON updated_at <= moment AND coalesce(ended_at > moment, true)
)
SELECT table_name, key_id, o.updated_at AS old_start, n.updated_at AS new_start,
    n.ended_at AS new_end, n.nth - coalesce(o.nth, 1) AS versions_closed,
    CASE WHEN o.nth IS NOT NULL THEN coalesce(array_to_string(
        list_filter(n.names, lambda name, i: o.texts[i] IS DISTINCT FROM n.texts[i]), ','), '')
    END AS changed_columns
FROM (FROM in_force WHERE year(moment) = 2026) n
LEFT JOIN (FROM in_force WHERE year(moment) = 2025) o USING (table_name, key_id)
WHERE n.updated_at > TIMESTAMP '2025-12-01'
