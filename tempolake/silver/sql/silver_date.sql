-- Every calendar row, unchanged.
SELECT * FROM dim_date
