-- Per day, the plays whose date key stands for that day, another, or none.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
dates AS (
    SELECT date_key, max(calendar_date) AS calendar_date FROM dim_date GROUP BY ALL
),
compared AS (
    SELECT stream_timestamp::DATE AS play_date, abs(calendar_date - play_date) AS days_off
    FROM plays LEFT JOIN dates USING (date_key)
)
SELECT play_date, count(*) AS plays, count(*) FILTER (days_off IS NULL) AS unresolved,
    count(*) FILTER (days_off = 0) AS matching, count(*) FILTER (days_off > 0) AS mismatching,
    max(days_off)::INTEGER AS max_days_off
FROM compared
GROUP BY ALL
