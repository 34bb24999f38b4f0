"""End-to-end pipeline jobs over a dataset directory, run after each load in a scratch lake."""

from collections.abc import Sequence
from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tempolake.gold.change_flow import open_flow
from tempolake.gold.reports import Report
from tempolake.gold.tables import WEEKLY_KPIS
from tempolake.lake import Lake
from tempolake.model import (
    EMPTY_LOAD,
    LANDING,
    LOAD,
    PLAY_DELETES,
    PLAYS,
    STAR,
    USER_DELETES,
    USERS,
    StarTable,
)
from tempolake.operators.differences import INSERT, OPERATION, diff_snapshots
from tempolake.operators.numbering import with_global_row_number
from tempolake.operators.scd import END_AT, START_AT
from tempolake.operators.stacking import union_with_label
from tempolake.parallel import parallel_map
from tempolake.plans.config import plan_from_json
from tempolake.plans.reconcile import count_rows_by_layer, find_keys_missing_from_gold
from tempolake.plans.refresh import PLANS, LakePlan, refresh_lake
from tempolake.plans.replay import refresh_after_each_delivery, source_as_of_load
from tempolake.scratch import materialize
from tempolake.sources.dataset import Dataset


def source_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for users and plays, and return weekly KPIs numbered in serving order."""
    lake = _build_refreshed_lake(
        Dataset(spark, data_dir), (USERS, PLAYS), [WEEKLY_KPIS]
    )
    numbered_df = with_global_row_number(
        WEEKLY_KPIS.read(lake), [*WEEKLY_KPIS.served_by, "year"], "position"
    )
    return numbered_df.withColumn("position", col("position").cast("int")).orderBy(
        "position"
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five tables from source to gold, and return their row counts per layer."""
    dataset = Dataset(spark, data_dir)
    lake = _build_refreshed_lake(dataset, STAR, [])
    counts = {
        table.name: count_rows_by_layer(lake, PLANS[table], dataset.read(table))
        for table in STAR
    }
    return union_with_label(counts, "table_name")


def rows_missing_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five tables, and list keys whose latest row is not in gold, with its last layer."""
    dataset = Dataset(spark, data_dir)
    lake = _build_refreshed_lake(dataset, STAR, [])
    missing_keys = {
        table.name: find_keys_missing_from_gold(
            lake, PLANS[table], dataset.read(table)
        ).toDF("key", "last_layer")
        for table in STAR
    }
    return union_with_label(missing_keys, "table_name")


def refresh_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate user and play deletes through all layers, and return the weekly KPIs per load."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    feeds = USERS, PLAYS, USER_DELETES, PLAY_DELETES
    refreshes = refresh_after_each_delivery(
        dataset, lake, _load_plan("with_deletes"), *feeds
    )
    kpis_by_load = {
        load_no: materialize(WEEKLY_KPIS.read(lake)) for load_no in refreshes
    }
    return union_with_label(kpis_by_load or {EMPTY_LOAD: WEEKLY_KPIS.read(lake)}, LOAD)


def onboard_feed_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, transform and stage the landing feed, configured entirely by a JSON plan."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    plan = _load_plan("landing_feed")
    list(refresh_after_each_delivery(dataset, lake, plan, LANDING))
    return open_flow(lake, plan.table(LANDING.name).gold).read()


def backfill_to_gold(
    spark: SparkSession, data_dir: str, from_date: str = "2025-11-01 00:00:00"
) -> DataFrame:
    """Backfill all five tables of a populated lake, and list the gold rows added or replaced.

    Silver cleaning is disabled so that every corrected value shows up in the diff.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    table_plans = [
        replace(table, silver=replace(table.silver, clean=None))
        for table in PLANS.values()
    ]
    plan = LakePlan(table_plans)
    last_load = max(
        refresh_after_each_delivery(dataset, lake, plan, *STAR), default=EMPTY_LOAD
    )

    def read_gold(table: StarTable) -> DataFrame:
        return open_flow(lake, PLANS[table].gold).read().drop(START_AT, END_AT)

    def diff_gold(table: StarTable, before_df: DataFrame) -> DataFrame:
        keeps_history = PLANS[table].gold.keep_history
        key_columns = [table.key, table.change_column] if keeps_history else [table.key]
        return diff_snapshots(before_df, read_gold(table), key_columns).select(
            col(table.key).alias("key_id"),
            col(table.change_column).cast("timestamp_ntz").alias("changed_at"),
            when(col(OPERATION) == INSERT, "added")
            .otherwise("replaced")
            .alias("effect"),
        )

    snapshots = parallel_map(
        spark, lambda table: materialize(read_gold(table), packed=True), STAR
    )
    from_dates = {table.name: from_date for table in STAR}
    refresh_lake(lake, source_as_of_load(dataset, last_load, *STAR), plan, from_dates)
    diffs = {
        table.name: diff_gold(table, before_df)
        for table, before_df in zip(STAR, snapshots)
    }
    return union_with_label(diffs, "table_name")


def _load_plan(name: str) -> LakePlan:
    plan_file = resources.files(__package__) / "json" / f"{name}.json"
    return plan_from_json(plan_file.read_text(encoding="utf-8"))


def _build_refreshed_lake(
    dataset: Dataset, tables: Sequence[StarTable], reports: Sequence[Report]
) -> Lake:
    lake = Lake.scratch(dataset.spark)
    plan = LakePlan([PLANS[table] for table in tables], reports)
    list(refresh_after_each_delivery(dataset, lake, plan, *tables))
    return lake
