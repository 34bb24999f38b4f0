-- The first delivered row of each user and change time.
SELECT * FROM dim_user
QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY load_no) = 1
