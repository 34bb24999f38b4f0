"""Ingestion jobs that run on a folder of source tables.

Each job replays the source one load at a time and runs against a scratch lake.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tempolake.ingest.reconcile import evaluate_lookback_windows, find_missed_rows
from tempolake.ingest.tables import DEVICE_TYPE_LENGTH, INGEST_SPECS
from tempolake.ingest.typed_copy import typed_copy
from tempolake.lake import Lake, Table
from tempolake.model import LANDING, LOAD, PLAYS, STAR, StarTable
from tempolake.operators.stacking import union_with_label
from tempolake.parallel import parallel_map
from tempolake.quality.integrity import count_key_violations
from tempolake.sources.changes import FrameSource
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame


def source_table_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Recreate the five typed source tables, append every load, and report key violations.

    No rows are rejected. Violations are reported for each table as of each load.
    """
    dataset, lake = Dataset(spark, data_dir), lake or Lake.scratch(spark)

    def reload(table: StarTable) -> tuple[str, DataFrame]:
        target_table = Table(lake, "source", table.name)
        if target_table.exists():
            target_table.start_over()
        target_table.declare(table.schema)
        for load_no in dataset.load_numbers(table):
            target_table.append(dataset.delivered_in(table, load_no))
        return table.name, target_table.read().select(col(table.key).alias("key"), LOAD)

    return count_key_violations(
        union_with_label(dict(parallel_map(spark, reload, STAR)), "table_name")
    )


def ingest_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays skipped by a strict high-watermark filter, with the reason for each."""
    return find_missed_rows(
        Dataset(spark, data_dir).read(PLAYS), PLAYS.key, PLAYS.change_column
    )


def lookback_sizing(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = (1, 6, 24, 72, 168, 720)
) -> DataFrame:
    """Compare lookback windows by the number of late plays captured and rows re-read."""
    return evaluate_lookback_windows(
        Dataset(spark, data_dir).read(PLAYS), PLAYS.change_column, hours
    )


def bronze_typed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the loosely typed landing feed to the plays schema and return the accepted rows."""
    landing_df = Dataset(spark, data_dir).read(LANDING)
    accepted, _ = typed_copy(
        Lake.scratch(spark),
        LANDING.name,
        landing_df,
        PLAYS.schema,
        {"device_type": DEVICE_TYPE_LENGTH},
    )
    return accepted.read(PLAYS.schema)
