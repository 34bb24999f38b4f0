-- The first delivered row of each user.
SELECT * FROM dim_user
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_no) = 1
