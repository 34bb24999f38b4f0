-- Per delivery, layer and table: the stored rows of the accounts erased then, and those that stay.
WITH runs AS (
    SELECT load_no AS run FROM dim_user
    UNION SELECT load_no FROM fact_stream UNION SELECT load_no FROM user_delete
),
source AS (
    SELECT 'dim_user' AS table_name, user_id AS id, user_id, updated_at AS changed, load_no
    FROM dim_user
    UNION ALL SELECT 'fact_stream', stream_id, user_id, stream_timestamp, load_no FROM fact_stream
),
copied AS (
    FROM source c
    WHERE c.changed IS NOT NULL AND coalesce(c.changed > (
        SELECT max(e.changed) FROM source e
        WHERE e.table_name = c.table_name AND e.load_no < c.load_no
    ), true)
),
bronze AS (
    SELECT copied.*, run, afterwards, erased_in
    FROM copied
    LEFT JOIN (SELECT user_id, min(load_no) AS erased_in FROM user_delete GROUP BY ALL) USING (user_id)
    JOIN (SELECT run, unnest([false, true]) AS afterwards FROM runs) ON load_no <= run
    WHERE erased_in IS NULL OR erased_in > run OR erased_in = run AND NOT afterwards
),
silver AS (
    FROM bronze
    QUALIFY table_name = 'fact_stream'
        OR row_number() OVER (PARTITION BY run, afterwards, table_name, id ORDER BY load_no) = 1
),
stored AS (
    SELECT 'bronze' AS layer, * FROM bronze
    UNION ALL SELECT 'silver', * FROM silver
    UNION ALL SELECT 'staging', * FROM silver WHERE id IS NOT NULL
    UNION ALL SELECT 'gold', * FROM silver WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, afterwards, table_name, id ORDER BY changed DESC) = 1
)
SELECT run AS load_no, layer, table_name, count(*) FILTER (erased_in = run) AS rows_erased,
    count(*) FILTER (afterwards) AS rows_after
FROM (
    FROM runs, (SELECT unnest(['bronze', 'silver', 'staging', 'gold']) AS layer),
        (SELECT unnest(['dim_user', 'fact_stream']) AS table_name)
)
LEFT JOIN stored USING (run, layer, table_name)
GROUP BY ALL
