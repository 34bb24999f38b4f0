-- Every track row, cleaned.
SELECT * REPLACE (replace(track_name, '-', ' ') AS track_name),
    CASE WHEN duration_sec < 150 THEN 'low'
         WHEN duration_sec BETWEEN 150 AND 300 THEN 'medium'
         ELSE 'high' END AS durationFlag
FROM dim_track
