"""Replay change logs directly into a layer so that downstream layers can run in isolation.

Each log is read once and partitioned by load. The partitions are then published one load at a time.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tempolake.ingest.bronze import Bronze
from tempolake.lake import BatchLog, Draft, Lake, Location
from tempolake.model import EMPTY_LOAD, LOAD, TRACKS, Feed
from tempolake.parallel import parallel_map
from tempolake.silver.tables import clean_tracks
from tempolake.sources.dataset import Dataset


def replay_into_bronze(dataset: Dataset, lake: Lake, *feeds: Feed) -> Iterator[int]:
    """Publish each load in order as bronze extracts, yielding the load number."""
    with Draft(lake.root) as temp_dir:
        for load_no, partitions in _split_by_delivery(
            {feed: dataset.read(feed) for feed in feeds}, temp_dir
        ).items():
            for feed, partition_dir in partitions.items():
                Bronze(lake, feed.name).adopt(partition_dir, feed.schema)
            yield load_no


def replay_into_silver(dataset: Dataset, lake: Lake, *feeds: Feed) -> Iterator[int]:
    """Append each load in order to the feeds' silver tables, yielding the load number.

    Tracks are cleaned, but nothing is deduplicated, so every change reaches the next layer.
    If all feeds are empty, a single empty load is yielded.
    """
    change_logs = {feed: dataset.read(feed) for feed in feeds}
    if TRACKS in change_logs:
        change_logs[TRACKS] = clean_tracks(change_logs[TRACKS])
    tables = {feed: BatchLog(lake, "silver", feed.name) for feed in feeds}
    for feed, table in tables.items():
        table.declare(change_logs[feed].schema)

    with Draft(lake.root) as temp_dir:
        for load_no, partitions in (
            _split_by_delivery(change_logs, temp_dir) or {EMPTY_LOAD: {}}
        ).items():
            for feed, partition_dir in partitions.items():
                tables[feed].adopt_batch(
                    load_no, partition_dir, change_logs[feed].schema
                )
            yield load_no


def _split_by_delivery(
    change_logs: Mapping[Feed, DataFrame], output_dir: Location
) -> dict[int, dict[Feed, Location]]:
    """Write the logs partitioned by load, and return each load's directories by feed, in order."""

    def write_partitions(feed: Feed) -> None:
        df = change_logs[feed].withColumn("delivery", col(LOAD))
        (output_dir / feed.name).write_rows(df, ["delivery"])

    parallel_map(output_dir.spark, write_partitions, change_logs)
    partitions_by_load = {}
    for feed in change_logs:
        for partition_dir in (output_dir / feed.name).children():
            partitions_by_load.setdefault(
                int(partition_dir.name.removeprefix("delivery=")), {}
            )[feed] = partition_dir
    return dict(sorted(partitions_by_load.items()))
