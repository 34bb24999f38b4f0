-- The members of each weekly cohort who play in each later week.
WITH plays AS (
    SELECT * FROM fact_stream
    WHERE stream_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id ORDER BY stream_timestamp DESC, load_no DESC) = 1
),
active AS (
    SELECT DISTINCT user_id, date_trunc('week', stream_timestamp)::DATE AS week
    FROM plays
    WHERE user_id IS NOT NULL
),
members AS (
    SELECT user_id, min(week) AS cohort_week FROM active GROUP BY ALL
),
sizes AS (
    SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active_users,
    cohort_users, count(*) / cohort_users AS retention
FROM active JOIN members USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
