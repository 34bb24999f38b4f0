"""Silver jobs over a dataset directory.

Each load is published to the bronze layer of a scratch lake. The stream then runs and stops,
so every load is processed by restarting from stored state.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tempolake.lake import Lake, Table
from tempolake.model import ARTISTS, DATES, LANDING, PLAYS, STAR, TRACKS, USERS, Feed
from tempolake.operators.stacking import row_counts
from tempolake.silver.replay import replay_into_bronze
from tempolake.silver.stream import SilverSpec, SilverStream, refresh_silver
from tempolake.silver.tables import SILVER, upper_names
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame


def silver_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream users into silver, keeping only the first row per user across all loads."""
    return _stream_each_delivery(spark, data_dir, USERS, SILVER[USERS])


def silver_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream users into silver, deduplicating by key and change timestamp to preserve updates."""
    spec = replace(SILVER[USERS], unique_by=(USERS.key, USERS.change_column))
    return _stream_each_delivery(spark, data_dir, USERS, spec)


def upper_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every user row into silver with its name in upper case."""
    spec = SilverSpec(USERS.name, clean=upper_names, declared=USERS.ddl)
    return _stream_each_delivery(spark, data_dir, USERS, spec)


def silver_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream artists into silver, keeping only the first row per artist across all loads."""
    return _stream_each_delivery(spark, data_dir, ARTISTS, SILVER[ARTISTS])


def silver_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every track row into silver, categorized by duration, with no hyphens in its name."""
    return _stream_each_delivery(spark, data_dir, TRACKS, SILVER[TRACKS])


def silver_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the date dimension into silver unchanged.

    The dimension rarely changes, so each load is followed by an extra run with no new data.
    """
    return _stream_each_delivery(
        spark, data_dir, DATES, SILVER[DATES], runs_per_delivery=2
    )


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every play into silver unchanged, exactly once across restarts."""
    return _stream_each_delivery(spark, data_dir, PLAYS, SILVER[PLAYS])


def rescue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing feed into the fixed plays schema, keeping mismatches as rescued data."""
    spec = SilverSpec(LANDING.name, declared=PLAYS.ddl, rescue=True)
    return _stream_each_delivery(spark, data_dir, LANDING, spec)


def silver_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five silver tables after each load, and report row counts and columns."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    log_rows = []
    for load_no in replay_into_bronze(dataset, lake, *STAR):
        appended_counts = refresh_silver(lake, list(SILVER.values()))
        tables = {name: Table(lake, "silver", name).read() for name in appended_counts}
        for name, total in row_counts(tables).collect():
            log_rows.append(
                (
                    name,
                    load_no,
                    appended_counts[name],
                    total,
                    ",".join(tables[name].columns),
                )
            )
    return literal_frame(
        spark,
        log_rows,
        "table_name STRING, load_no INT, rows_appended BIGINT, rows_total BIGINT, "
        "column_names STRING",
    )


def _stream_each_delivery(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    spec: SilverSpec,
    runs_per_delivery: int = 1,
) -> DataFrame:
    lake = Lake.scratch(spark)
    stream = SilverStream(lake, spec)
    for _ in replay_into_bronze(Dataset(spark, data_dir), lake, feed):
        for _ in range(runs_per_delivery):
            stream.refresh()
    return stream.read()
