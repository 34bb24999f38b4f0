-- The old and new value of each column that a user version changed.
WITH user_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no DESC) = 1
),
cells AS (
    SELECT user_id, updated_at AS changed_at,
        unnest(['user_name', 'country', 'subscription_type', 'start_date', 'end_date'])
            AS column_name,
        unnest([user_name, country, subscription_type, start_date::TEXT, end_date::TEXT])
            AS new_value
    FROM user_versions
)
SELECT user_id, changed_at, column_name, lag(new_value) OVER same_cell AS old_value, new_value
FROM cells
WINDOW same_cell AS (PARTITION BY user_id, column_name ORDER BY changed_at)
QUALIFY row_number() OVER same_cell > 1 AND old_value IS DISTINCT FROM new_value
