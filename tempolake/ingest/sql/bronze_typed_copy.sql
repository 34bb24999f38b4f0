-- The landing rows whose numbers and times all convert.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_key, ' *[+-]?[0-9]+ *')
             THEN try_cast(trim(date_key, ' ') AS BIGINT) END AS typed_key,
        CASE WHEN regexp_full_match(listen_duration, ' *[+-]?[0-9]+ *')
             THEN try_cast(trim(listen_duration, ' ') AS INTEGER) END AS typed_duration,
        CASE WHEN regexp_full_match(stream_timestamp,
                  ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
              AND trim(stream_timestamp, ' ') NOT LIKE '0000%'
             THEN try_cast(trim(stream_timestamp, ' ') AS TIMESTAMP) END AS typed_timestamp
    FROM stream_landing
)
SELECT stream_id, user_id, track_id, typed_key AS date_key, typed_duration AS listen_duration,
    left(device_type, 50) AS device_type, typed_timestamp AS stream_timestamp, load_no
FROM typed t
WHERE (t.date_key IS NULL OR typed_key IS NOT NULL)
    AND (t.listen_duration IS NULL OR typed_duration IS NOT NULL)
    AND (t.stream_timestamp IS NULL OR typed_timestamp IS NOT NULL)
