-- Every play row with its first-delivered user and each row of its track.
WITH users AS (
    SELECT * FROM dim_user
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_no) = 1
)
SELECT f.stream_id, f.listen_duration, u.user_id, u.user_name, t.track_id,
    replace(t.track_name, '-', ' ') AS track_name
FROM fact_stream f
LEFT JOIN users u ON f.user_id = u.user_id
LEFT JOIN dim_track t ON f.track_id = t.track_id
