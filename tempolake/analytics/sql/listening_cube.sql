-- Users, plays and listening time for every subset of country, plan and device.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
users AS (
    SELECT * FROM dim_user
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, load_no DESC) = 1
)
SELECT country, subscription_type, device_type, grouping(country) = 1 AS all_countries,
    grouping(subscription_type) = 1 AS all_plans, grouping(device_type) = 1 AS all_devices,
    count(DISTINCT user_id) AS active_users, count(*) AS total_streams,
    sum(listen_duration)::BIGINT AS total_listen_duration
FROM plays JOIN users USING (user_id)
GROUP BY CUBE (country, subscription_type, device_type)
HAVING count(*) > 0
