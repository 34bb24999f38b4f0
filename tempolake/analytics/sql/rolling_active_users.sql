-- Distinct users over the 1, 7 and 28 dates that end with each date of play.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
active AS (
    SELECT DISTINCT user_id, stream_timestamp::DATE AS day FROM plays WHERE user_id IS NOT NULL
)
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > play_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM active)
JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
