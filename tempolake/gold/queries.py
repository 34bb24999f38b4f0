"""Gold layer jobs that run against a directory of source tables.

Incremental jobs process one load at a time. Each load is appended to the silver layer of a
scratch lake, and the job resumes from its persisted state.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tempolake.gold import kpis, star, tables
from tempolake.gold.change_flow import ChangeFlow, DeleteFeed, FlowSpec
from tempolake.gold.incremental_kpis import IncrementalWeeklyKpis
from tempolake.gold.inferred_members import InferredMembers
from tempolake.gold.reports import Report, overwrite_gold_table
from tempolake.gold.stored_history import HistoryReader
from tempolake.gold.tables import GOLD
from tempolake.lake import BatchLog, Lake
from tempolake.model import (
    ARTISTS,
    DATES,
    EMPTY_LOAD,
    LOAD,
    PLAY_DELETES,
    PLAYS,
    STAR,
    TRACKS,
    USER_DELETES,
    USERS,
    Feed,
    StarTable,
)
from tempolake.operators import scd
from tempolake.operators.stacking import row_counts, union_with_label
from tempolake.parallel import parallel_map
from tempolake.silver.replay import replay_into_silver
from tempolake.silver.tables import clean_tracks
from tempolake.sources.dataset import Dataset

MONTH_STARTS = (datetime(2025, 11, 1), datetime(2025, 12, 1), datetime(2026, 1, 1))


def gold_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD type 2 user dimension, dropping and counting rows with a null ID."""
    return _run_flow(spark, data_dir, GOLD[USERS], USERS)


def gold_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD type 2 artist dimension, dropping and counting rows with a null ID."""
    return _run_flow(spark, data_dir, GOLD[ARTISTS], ARTISTS)


def gold_dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD type 2 track dimension from cleaned silver rows."""
    return _run_flow(spark, data_dir, GOLD[TRACKS], TRACKS)


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD type 2 date dimension, whose validity intervals use dates."""
    return _run_flow(spark, data_dir, GOLD[DATES], DATES)


def gold_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert plays into the fact table, keeping the latest record for each play."""
    return _run_flow(spark, data_dir, GOLD[PLAYS], PLAYS)


def scd2_tracked_columns(
    spark: SparkSession,
    data_dir: str,
    untracked: Sequence[str] = ("user_name", "start_date", "end_date"),
) -> DataFrame:
    """Maintain user history without creating versions for changes to `untracked` columns."""
    change_spec = replace(USERS.changes, untracked=tuple(untracked))
    return _run_flow(spark, data_dir, replace(GOLD[USERS], changes=change_spec), USERS)


def scd2_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a user history in which deletes close versions and later changes reopen accounts."""
    spec = replace(GOLD[USERS], deletes=DeleteFeed(USER_DELETES.name))
    return _run_flow(spark, data_dir, spec, USERS, USER_DELETES)


def fact_upsert_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes to the fact table, handling out-of-order events."""
    spec = replace(GOLD[PLAYS], deletes=DeleteFeed(PLAY_DELETES.name))
    return _run_flow(spark, data_dir, spec, PLAYS, PLAY_DELETES)


def gold_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold layer after each load and return the final row count of each table."""
    lake = Lake.scratch(spark)
    for _ in replay_into_silver(Dataset(spark, data_dir), lake, *STAR):
        tables.refresh_gold(lake)
    return row_counts(tables.read_gold_tables(lake))


def late_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return inferred members for users whose plays arrive before their user record."""
    dataset = Dataset(spark, data_dir)
    user_dimension = InferredMembers(
        Lake.scratch(spark), "dimuser_members", USERS.key, PLAYS.key
    )
    for load_no in dataset.load_numbers(USERS, PLAYS) or [EMPTY_LOAD]:
        incoming_users = dataset.delivered_in(USERS, load_no).drop(LOAD)
        user_dimension.apply(
            load_no, incoming_users, dataset.delivered_in(PLAYS, load_no)
        )
    return user_dimension.placeholders().select(
        "user_id",
        "inferred_load",
        "resolved_load",
        col("waiting_facts").alias("waiting_streams"),
        "country",
        "subscription_type",
    )


def closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the superseded versions in the track history."""
    return scd.closed_versions(_build_clean_track_history(spark, data_dir))


def key_history(
    spark: SparkSession, data_dir: str, track_ids: Sequence[int] = (46, 5)
) -> DataFrame:
    """Look up every version of the given tracks. The ID filter is pushed down to the scan."""
    return scd.key_history(
        _build_clean_track_history(spark, data_dir), TRACKS.key, track_ids
    )


def dimension_as_of(
    spark: SparkSession, data_dir: str, timestamps: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return a snapshot of the track dimension as of each timestamp."""
    return scd.snapshots(Dataset(spark, data_dir).history(TRACKS), timestamps)


def stored_history_compare(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = MONTH_STARTS[1:],
) -> DataFrame:
    """Store user, artist and track histories and return the changes between two timestamps."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)

    def store_and_compare(table: StarTable) -> tuple[str, DataFrame]:
        BatchLog(lake, "silver", table.name).store_batch(0, dataset.read(table))
        ChangeFlow(lake, GOLD[table]).refresh()
        diff_df = HistoryReader(lake, GOLD[table]).compare(*timestamps)
        return table.name, diff_df.withColumnRenamed(table.key, "key_id")

    return union_with_label(
        dict(parallel_map(spark, store_and_compare, (USERS, ARTISTS, TRACKS))),
        "table_name",
    )


def dimension_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the user history into an audit trail of old and new values per changed column."""
    audited_columns = [
        "user_name",
        "country",
        "subscription_type",
        "start_date",
        "end_date",
    ]
    return scd.column_changes(
        Dataset(spark, data_dir).keyed(USERS), USERS.changes, audited_columns
    )


def user_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return active users, plays and listening time per week and plan."""
    return _refresh_and_read_report(spark, data_dir, tables.WEEKLY_KPIS)


def top_tracks_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the five most played tracks for each user country."""
    return _refresh_and_read_report(spark, data_dir, tables.COUNTRY_CHARTS)


def most_streamed_tracks_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the top five tracks per week over the last four weeks of data."""
    return _refresh_and_read_report(spark, data_dir, tables.WEEKLY_CHARTS)


def avg_listen_duration_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the average listening time per device type."""
    return _refresh_and_read_report(spark, data_dir, tables.DEVICE_LISTENING)


def weekly_kpis_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly KPIs, counting each play once under the user's plan at play time."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_point_in_time_kpis(dataset.plays(), dataset.history(USERS))


def weekly_kpis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly KPIs incrementally and return the rows each load inserted or restated."""
    dataset = Dataset(spark, data_dir)
    incremental_kpis = IncrementalWeeklyKpis(Lake.scratch(spark))
    for load_no in dataset.load_numbers(PLAYS, USERS) or [EMPTY_LOAD]:
        incremental_kpis.refresh(
            load_no, *(dataset.delivered_in(table, load_no) for table in (PLAYS, USERS))
        )
    return incremental_kpis.published.read()


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with the user and track names as they appear in silver.

    Silver retains every row for a track, so each play fans out to one row per matching track row.
    """
    dataset = Dataset(spark, data_dir)
    tracks = clean_tracks(dataset.read(TRACKS))
    return star.plays_with_names(
        dataset.read(PLAYS), dataset.first_delivered(USERS), tracks
    )


def star_join_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with one row per play and current attributes from all four dimensions."""
    dataset = Dataset(spark, data_dir)
    wide_df = star.denormalize_plays(
        *map(dataset.current, (PLAYS, USERS, TRACKS, ARTISTS, DATES))
    )
    return overwrite_gold_table(Lake.scratch(spark), "plays_wide", wide_df)


def star_join_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the user and track versions that were valid at play time."""
    dataset = Dataset(spark, data_dir)
    return star.plays_with_versions(
        dataset.plays(), dataset.history(USERS), dataset.history(TRACKS)
    )


def _run_flow(
    spark: SparkSession, data_dir: str, spec: FlowSpec, *feeds: Feed
) -> DataFrame:
    flow = ChangeFlow(Lake.scratch(spark), spec)
    for _ in replay_into_silver(Dataset(spark, data_dir), flow.lake, *feeds):
        flow.refresh()
    return flow.read()


def _refresh_and_read_report(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    """Refresh and read a report from all plays and each user's first row, mirroring staging."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    inputs = {tables.FACT: dataset.read(PLAYS)}
    if tables.USER_DIMENSION in report.inputs:
        inputs[tables.USER_DIMENSION] = dataset.first_delivered(USERS)
    report.refresh(lake, inputs)
    return report.serve(lake)


def _build_clean_track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = clean_tracks(Dataset(spark, data_dir).read(TRACKS))
    return scd.history(tracks, TRACKS.changes).drop(LOAD)
