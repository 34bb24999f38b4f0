"""Top tracks by play count in each seven-day sliding window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    to_date,
)

from tempolake.gold.kpis import chart
from tempolake.lake import KeyedTable, Lake, Table
from tempolake.operators.partitioning import repartition_by_size
from tempolake.streaming.live_table import FirstPlays, LiveTable

WINDOW_DAYS = 7


class TrendingTracks(LiveTable):
    """Counts the first delivered version of each play, however late, in all seven of its windows.

    Plays are merged into stored counts per day and track. Only the windows that overlap a
    micro-batch's date range are re-ranked from those counts. Other rankings are left unchanged.
    """

    columns = "window_start DATE, track_id BIGINT, total_streams BIGINT, rank INT"

    def __init__(self, lake: Lake):
        self._daily = KeyedTable(
            lake,
            "gold",
            "daily_track_plays",
            ["day", "track_id"],
            _aggregate_daily_counts,
        )
        super().__init__(lake, Table(lake, "gold", "trending_tracks"), [self._daily])

    def sources(self) -> list[Table]:
        return [FirstPlays.up_to_date(self.lake)]

    def arrivals(self, plays: DataFrame) -> DataFrame:
        play_date = to_date("stream_timestamp")
        play_count = lit(1).cast("long")
        return plays.select(
            play_date.alias("day"), "track_id", play_count.alias("streams")
        ).dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._daily.merge(batch_id, batch_df)
        first_day, last_day = batch_df.agg(F.min("day"), F.max("day")).first()
        if first_day is not None:
            self._rank_again(date_sub(lit(first_day), WINDOW_DAYS - 1), lit(last_day))

    def _rank_again(self, min_window_start: Column, max_window_start: Column) -> None:
        is_affected_window = col("window_start").between(
            min_window_start, max_window_start
        )
        in_date_range = col("day").between(
            min_window_start, date_add(max_window_start, WINDOW_DAYS - 1)
        )
        window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
        exploded_row_count = (
            WINDOW_DAYS * self._daily.files().filter(in_date_range).count()
        )
        counts = (
            # There is already one row per track and day, so shuffle before exploding into windows.
            repartition_by_size(
                self._daily.read().filter(in_date_range), exploded_row_count, "track_id"
            )
            .withColumn("window_start", explode(window_starts))
            .filter(is_affected_window)
            .groupBy("window_start", "track_id")
            .agg(F.sum("streams").alias("total_streams"))
        )
        unchanged_df = self.table.read().filter(~is_affected_window)
        self.table.replace(unchanged_df.unionByName(chart(counts, ["window_start"])))


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "track_id").agg(F.sum("streams").alias("streams"))
