-- Every play row with its user's newest row among the deliveries up to its own.
WITH known AS (
    SELECT l.load_no, u.user_id, u.country, u.subscription_type, u.updated_at
    FROM (SELECT DISTINCT load_no FROM fact_stream) l
    JOIN dim_user u ON u.load_no <= l.load_no AND u.updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.load_no, u.user_id ORDER BY u.updated_at DESC, u.load_no DESC) = 1
)
SELECT stream_id, load_no, user_id, country, subscription_type, updated_at AS user_version_at
FROM fact_stream LEFT JOIN known USING (load_no, user_id)
