-- The first delivered row of each artist.
SELECT * FROM dim_artist
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY load_no) = 1
