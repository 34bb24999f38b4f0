-- What the upsert does with the rows of each delivery.
WITH offered AS (
    SELECT *, count(*) AS copies FROM fact_stream GROUP BY ALL
),
judged AS (
    SELECT n.load_no, n.copies,
        CASE WHEN n.stream_timestamp IS NULL THEN 'unsequenced'
             WHEN s.stream_id IS NULL THEN 'inserted'
             WHEN n.stream_timestamp < s.stream_timestamp THEN 'stale'
             WHEN n.stream_timestamp = s.stream_timestamp
              AND n.device_type IS NOT DISTINCT FROM s.device_type
              AND [n.user_id, n.track_id, n.date_key, n.listen_duration] IS NOT DISTINCT FROM
                  [s.user_id, s.track_id, s.date_key, s.listen_duration] THEN 'unchanged'
             ELSE 'updated' END AS outcome
    FROM offered n
    LEFT JOIN offered s
        ON s.stream_id = n.stream_id AND s.load_no < n.load_no AND s.stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY n.stream_id, n.load_no ORDER BY s.stream_timestamp DESC, s.load_no DESC) = 1
)
SELECT load_no, sum(copies)::BIGINT AS received, (sum(copies) - count(*))::BIGINT AS repeated,
    count(*) FILTER (outcome = 'unsequenced') AS unsequenced,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'stale') AS stale,
    count(*) FILTER (outcome = 'unchanged') AS unchanged,
    count(*) FILTER (outcome = 'updated') AS updated
FROM judged
GROUP BY ALL
