-- First-delivered updates with the first-delivered plays of the following 24 hours.
WITH updates AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no) = 1
),
plays AS (
    SELECT * FROM fact_stream
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY load_no) = 1
)
SELECT user_id, updated_at, subscription_type, stream_id, stream_timestamp, track_id
FROM updates JOIN plays USING (user_id)
WHERE stream_timestamp >= updated_at AND stream_timestamp < updated_at + INTERVAL 24 HOUR
