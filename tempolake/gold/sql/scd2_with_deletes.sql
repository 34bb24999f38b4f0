-- User versions, each ended by the next version or delete.
WITH user_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no DESC) = 1
),
moments AS (
    SELECT user_id, updated_at AS moment, false AS is_delete FROM user_versions
    UNION ALL SELECT user_id, deleted_at, true FROM user_delete
),
bounded AS (
    SELECT v.*, v.updated_at AS __START_AT,
        (SELECT min(moment) FROM moments m WHERE m.user_id = v.user_id AND moment > v.updated_at)
            AS __END_AT
    FROM user_versions v
    ANTI JOIN user_delete d ON d.user_id = v.user_id AND d.deleted_at = v.updated_at
)
SELECT b.*,
    EXISTS (SELECT 1 FROM moments m WHERE m.user_id = b.user_id AND moment = __END_AT AND is_delete)
        AS ended_by_delete
FROM bounded b
