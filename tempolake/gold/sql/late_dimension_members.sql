-- The users who had plays delivered before their first row.
WITH users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_no) = 1
)
SELECT f.user_id, min(f.load_no) AS inferred_load, u.load_no AS resolved_load,
    count(DISTINCT f.stream_id) AS waiting_streams, u.country, u.subscription_type
FROM fact_stream f LEFT JOIN users u ON f.user_id = u.user_id
WHERE f.user_id IS NOT NULL AND (u.load_no IS NULL OR f.load_no < u.load_no)
GROUP BY ALL
