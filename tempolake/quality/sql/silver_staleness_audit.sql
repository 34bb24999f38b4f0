-- Per column, the users and artists whose first delivered value isn't their newest.
WITH cells AS (
    SELECT 'dim_user' AS table_name, user_id AS id, updated_at, load_no,
        unnest(['user_name', 'country', 'subscription_type', 'start_date', 'end_date'])
            AS column_name,
        unnest([user_name, country, subscription_type, start_date::TEXT, end_date::TEXT]) AS cell
    FROM (SELECT * FROM dim_user UNION ALL BY NAME SELECT NULL AS user_id)
    UNION ALL
    SELECT 'dim_artist', artist_id, updated_at, load_no,
        unnest(['artist_name', 'genre', 'country']), unnest([artist_name, genre, country])
    FROM (SELECT * FROM dim_artist UNION ALL BY NAME SELECT NULL AS artist_id)
),
compared AS (
    SELECT table_name, column_name, id IS NOT NULL AND count(updated_at) > 0 AS known,
        first(cell ORDER BY load_no)
            IS DISTINCT FROM first(cell ORDER BY updated_at DESC NULLS LAST, load_no DESC) AS stale
    FROM cells
    GROUP BY table_name, column_name, id
)
SELECT table_name, column_name, count(*) FILTER (known) AS keys,
    count(*) FILTER (known AND stale) AS stale_keys
FROM compared
GROUP BY ALL
