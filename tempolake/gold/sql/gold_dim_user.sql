-- Every version of each user, with its period of validity.
WITH versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no DESC) = 1
)
SELECT *, updated_at AS __START_AT,
    lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS __END_AT
FROM versions
