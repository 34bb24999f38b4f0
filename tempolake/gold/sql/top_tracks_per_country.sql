-- The five most played tracks per first-delivered country of the listener.
WITH users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_no) = 1
),
counts AS (
    SELECT country, track_id, count(*) AS total_streams
    FROM fact_stream JOIN users USING (user_id)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY country ORDER BY total_streams DESC, track_id NULLS FIRST)
        ::INTEGER AS rank
FROM counts
QUALIFY rank <= 5
