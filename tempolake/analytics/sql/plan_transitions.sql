-- Moves between plans per month.
WITH user_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no DESC) = 1
),
moves AS (
    SELECT user_id, date_trunc('month', updated_at)::DATE AS month_start,
        lag(subscription_type) OVER in_order AS from_plan, subscription_type AS to_plan
    FROM user_versions
    WINDOW in_order AS (PARTITION BY user_id ORDER BY updated_at)
    QUALIFY row_number() OVER in_order > 1 AND from_plan IS DISTINCT FROM to_plan
)
SELECT month_start, from_plan, to_plan, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM moves
GROUP BY ALL
