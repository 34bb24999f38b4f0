"""Running totals per track, adjusted for corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tempolake.lake import KeyedTable, Lake
from tempolake.lake.keyed_table import RETIRED
from tempolake.model import LOAD, PLAYS
from tempolake.operators import scd
from tempolake.streaming.live_table import LiveTable

_PLAY_COLUMNS = ["stream_id", "track_id", "listen_duration", "stream_timestamp", LOAD]


class TrackTotals(LiveTable):
    """Counts each play once, using its latest version.

    A state table holds the current version of each play. When a micro-batch supersedes one, the
    old row is retracted and the new row is added, so totals never need a full recomputation.
    """

    columns = "track_id BIGINT, total_streams BIGINT, total_listen_duration BIGINT"

    def __init__(self, lake: Lake):
        table = KeyedTable(lake, "gold", "track_totals", ["track_id"], _sum_by_track)
        self._counted = KeyedTable(
            lake, "gold", "track_totals_counted", ["stream_id"], _get_latest_plays
        )
        super().__init__(lake, table, [self._counted])

    def arrivals(self, plays: DataFrame) -> DataFrame:
        return plays.select(_PLAY_COLUMNS).dropna(subset="stream_timestamp")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counted.merge(batch_id, batch_df)
        self.table.merge(batch_id, _compute_deltas(self._counted.last_revision()))


def _get_latest_plays(plays: DataFrame) -> DataFrame:
    return scd.current_rows(plays, PLAYS.changes)


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Return deltas to the track totals: positive for new rows, negative for superseded rows."""
    count_delta = when(col(RETIRED), -1).otherwise(1).cast("long")
    duration_delta = count_delta * coalesce("listen_duration", lit(0))
    return changes.select(
        "track_id",
        count_delta.alias("total_streams"),
        duration_delta.alias("total_listen_duration"),
    )


def _sum_by_track(df: DataFrame) -> DataFrame:
    """Sum per track, dropping all-zero totals. The sums for a single batch may be negative."""
    sums = [
        F.sum(name).alias(name) for name in ("total_streams", "total_listen_duration")
    ]
    totals = df.groupBy("track_id").agg(*sums)
    return totals.filter("total_streams != 0 OR total_listen_duration != 0")
