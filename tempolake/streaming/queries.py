"""Streaming jobs that run against a dataset directory.

Deliveries are replayed into a scratch lake one at a time. Except for the monitor, each job runs
to completion after every delivery and resumes from its stored state for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from tempolake.lake import Lake
from tempolake.model import PLAYS, STAR, USERS, Feed
from tempolake.silver.replay import replay_into_bronze, replay_into_silver
from tempolake.silver.tables import SILVER
from tempolake.sources.dataset import Dataset
from tempolake.streaming.enriched_plays import EnrichedPlays
from tempolake.streaming.hourly_devices import HourlyDevices
from tempolake.streaming.live_table import LiveTable
from tempolake.streaming.monitor import FreshnessMonitor
from tempolake.streaming.plays_after_update import PlaysAfterUpdate
from tempolake.streaming.sessions import Sessions
from tempolake.streaming.track_totals import TrackTotals
from tempolake.streaming.trending_tracks import TrendingTracks


def stream_hourly_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly plays and listening time per device, dropping rows over a day late."""
    return _replay_live_table(spark, data_dir, HourlyDevices, PLAYS)


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five tracks in each seven-day sliding window, counting each play once."""
    return _replay_live_table(spark, data_dir, TrendingTracks, PLAYS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize plays, extending or merging existing sessions as late plays arrive."""
    return _replay_live_table(spark, data_dir, Sessions, PLAYS)


def stream_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per track, retracting rows superseded by corrections."""
    return _replay_live_table(spark, data_dir, TrackTotals, PLAYS)


def stream_enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with the user's country and subscription type as of processing time."""
    return _replay_live_table(spark, data_dir, EnrichedPlays, PLAYS, USERS)


def stream_plays_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account update to the user's plays in the following 24 hours."""
    return _replay_live_table(spark, data_dir, PlaysAfterUpdate, PLAYS, USERS)


def stream_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five silver streams on a ten-second trigger and return their batch and alert events.

    The first delivery lands before the streams start, and the rest arrive while they run.
    """
    lake = Lake.scratch(spark)
    deliveries = replay_into_bronze(Dataset(spark, data_dir), lake, *STAR)
    next(deliveries, None)
    with FreshnessMonitor(lake, list(SILVER.values())) as monitor:
        for _ in deliveries:
            monitor.poll()
        monitor.watch(until_caught_up=True)
    return monitor.log()


def _replay_live_table(
    spark: SparkSession, data_dir: str, table_cls: type[LiveTable], *feeds: Feed
) -> DataFrame:
    lake = Lake.scratch(spark)
    table = table_cls(lake)
    for _ in replay_into_silver(Dataset(spark, data_dir), lake, *feeds):
        table.refresh()
    return table.read()
