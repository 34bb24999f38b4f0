-- Each track's latest version at the start of three months.
WITH track_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_track
    WHERE track_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, updated_at ORDER BY load_no DESC) = 1
),
candidates AS (
    SELECT unnest([TIMESTAMP '2025-11-01', TIMESTAMP '2025-12-01', TIMESTAMP '2026-01-01'])
        AS as_of, *
    FROM track_versions
)
SELECT * FROM candidates
WHERE updated_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, track_id ORDER BY updated_at DESC) = 1
