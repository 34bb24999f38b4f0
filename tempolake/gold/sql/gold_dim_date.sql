-- Every version of each date key, with its period of validity.
WITH versions AS (
    SELECT * EXCLUDE (load_no) FROM dim_date
    WHERE date_key IS NOT NULL AND calendar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date_key, calendar_date ORDER BY load_no DESC) = 1
)
SELECT *, calendar_date AS __START_AT,
    lead(calendar_date) OVER (PARTITION BY date_key ORDER BY calendar_date) AS __END_AT
FROM versions
