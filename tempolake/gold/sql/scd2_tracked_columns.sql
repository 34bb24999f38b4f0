-- One version per run of a user's changes with the same country and plan.
WITH user_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no DESC) = 1
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY updated_at)
        - row_number() OVER (PARTITION BY user_id, country, subscription_type ORDER BY updated_at)
            AS run
    FROM user_versions
),
last_changes AS (
    SELECT * EXCLUDE (run), min(updated_at) OVER same_run AS __START_AT
    FROM runs
    WINDOW same_run AS (PARTITION BY user_id, country, subscription_type, run)
    QUALIFY updated_at = max(updated_at) OVER same_run
)
SELECT *, lead(__START_AT) OVER (PARTITION BY user_id ORDER BY __START_AT) AS __END_AT
FROM last_changes
