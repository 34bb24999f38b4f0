-- For each length of lookback, the rows that only it would store, and those that it reads again.
WITH runs AS (
    SELECT l.load_no AS run,
        (SELECT max(e.stream_timestamp) FROM fact_stream e WHERE e.load_no < l.load_no) AS mark
    FROM (SELECT DISTINCT load_no FROM fact_stream) l
),
offered AS (
    SELECT fact_stream.*, run, coalesce(date_diff('microsecond', stream_timestamp, mark), -1) AS behind
    FROM fact_stream JOIN runs ON load_no <= run AND stream_timestamp IS NOT NULL
),
never_copied AS (
    SELECT * EXCLUDE (load_no, run, behind), min(behind) AS nearest
    FROM offered
    GROUP BY ALL
    HAVING min(behind) >= 0
)
SELECT lookback_hours,
    (SELECT count(*) FROM never_copied) AS late_rows,
    (SELECT count(*) FROM never_copied WHERE nearest < lookback_hours * 3600000000) AS caught_rows,
    (SELECT count(*) FROM offered WHERE load_no < run AND behind < lookback_hours * 3600000000)
        AS reread_rows
FROM (SELECT unnest([1, 6, 24, 72, 168, 720]) AS lookback_hours)
