-- Passes, failures and drops per table, delivery and rule.
WITH judged AS (
    SELECT 'dim_user' AS table_name, load_no, ['id_present', 'dates_ordered'] AS rules,
        [user_id IS NOT NULL, (end_date IS NULL OR end_date >= start_date) IS TRUE] AS verdicts
    FROM dim_user
    UNION ALL SELECT 'dim_artist', load_no, ['id_present'], [artist_id IS NOT NULL] FROM dim_artist
    UNION ALL SELECT 'dim_track', load_no, ['artist_present', 'duration_positive'],
        [artist_id IS NOT NULL, (duration_sec > 0) IS TRUE]
    FROM dim_track
    UNION ALL SELECT 'dim_date', load_no, ['date_present'], [calendar_date IS NOT NULL]
    FROM dim_date
    UNION ALL SELECT 'fact_stream', load_no, ['user_present', 'duration_not_negative'],
        [user_id IS NOT NULL, (listen_duration >= 0) IS TRUE]
    FROM fact_stream
),
per_rule AS (
    SELECT table_name, load_no, unnest(rules) AS rule_name, unnest(verdicts) AS met,
        list_contains(verdicts, false) AS dropped
    FROM judged
)
SELECT table_name, load_no, rule_name, count(*) FILTER (met) AS passed,
    count(*) FILTER (NOT met) AS failed, count(*) FILTER (dropped) AS rows_dropped
FROM per_rule
GROUP BY ALL
