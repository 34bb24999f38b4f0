-- Nulls, distinct values, blanks and lengths per table, delivery and column.
WITH cells AS (
    SELECT 'dim_user' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM dim_user)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
    UNION ALL
    SELECT 'dim_artist' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM dim_artist)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
    UNION ALL
    SELECT 'dim_track' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM dim_track)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
    UNION ALL
    SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM dim_date)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
    UNION ALL
    SELECT 'fact_stream' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM fact_stream)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
),
typed AS (
    SELECT *, ends_with(column_name, '_name')
        OR column_name IN ('country', 'subscription_type', 'genre', 'device_type') AS is_text
    FROM cells
)
SELECT table_name, load_no::INTEGER AS load_no, column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM typed
GROUP BY table_name, load_no, column_name, is_text
