-- The track versions that a later one has superseded.
WITH cleaned AS (
    SELECT * REPLACE (replace(track_name, '-', ' ') AS track_name),
        CASE WHEN duration_sec < 150 THEN 'low'
             WHEN duration_sec BETWEEN 150 AND 300 THEN 'medium'
             ELSE 'high' END AS durationFlag
    FROM dim_track
),
versions AS (
    SELECT * EXCLUDE (load_no) FROM cleaned
    WHERE track_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY load_no DESC) = 1
)
SELECT *, updated_at AS __START_AT,
    lead(updated_at) OVER (PARTITION BY track_id ORDER BY updated_at) AS __END_AT
FROM versions
QUALIFY __END_AT IS NOT NULL
