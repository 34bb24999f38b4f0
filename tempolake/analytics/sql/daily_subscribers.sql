-- The users whose latest version has a running subscription, per day and plan.
WITH user_versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_user
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no DESC) = 1
),
described AS (
    SELECT *
    FROM (SELECT DISTINCT calendar_date FROM dim_date)
    JOIN user_versions ON updated_at::DATE <= calendar_date
    QUALIFY row_number() OVER (PARTITION BY calendar_date, user_id ORDER BY updated_at DESC) = 1
)
SELECT calendar_date, subscription_type, count(*) AS subscribers
FROM described
WHERE start_date <= calendar_date AND (end_date IS NULL OR end_date >= calendar_date)
GROUP BY ALL
