-- Per delivery and column, the landing values that don't convert or aren't declared.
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
),
cells AS (
    SELECT load_no,
        unnest(['date_key', 'listen_duration', 'stream_timestamp',
            'app_version', 'client_info', 'play_tags']) AS column_name,
        unnest(repeat(['unconvertible'], 3) || repeat(['undeclared'], 3)) AS problem,
        unnest([date_key IS NOT NULL AND typed_key IS NULL,
            listen_duration IS NOT NULL AND typed_duration IS NULL,
            stream_timestamp IS NOT NULL AND typed_timestamp IS NULL,
            app_version IS NOT NULL, client_info IS NOT NULL, play_tags IS NOT NULL]) AS misfit
    FROM typed
)
SELECT load_no, column_name, problem, count(*) FILTER (misfit) AS misfits, count(*) AS row_count
FROM cells
GROUP BY ALL
HAVING misfits > 0
