"""Interval join between account updates and subsequent plays."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, to_date

from tempolake.lake import BatchLog, Lake, Table
from tempolake.model import LOAD, USERS
from tempolake.operators.joins import lookup
from tempolake.operators.narrowing import prefilter_by_keys
from tempolake.sources.changes import bound
from tempolake.streaming.dedup import append_deduplicated
from tempolake.streaming.live_table import FirstPlays, LiveTable

FOLLOW_UP_WINDOW = timedelta(hours=24)

_UPDATE_KEY = ["user_id", "updated_at"]
_UPDATE_COLUMNS = [*_UPDATE_KEY, "subscription_type"]
_PLAY_COLUMNS = ["stream_id", "stream_timestamp", "track_id"]


class PlaysAfterUpdate(LiveTable):
    """Joins two streams, either of which may lag the other by any amount.

    Spark's stream-stream join would have to keep every play in state indefinitely. Instead, both
    sides are stored as deduplicated tables, and each micro-batch appends the matches for its rows.
    """

    columns = (
        "user_id BIGINT, updated_at TIMESTAMP_NTZ, subscription_type STRING, stream_id BIGINT, "
        "stream_timestamp TIMESTAMP_NTZ, track_id BIGINT"
    )

    def __init__(self, lake: Lake):
        table = BatchLog(lake, "gold", "plays_after_update")
        self._updates = BatchLog(lake, "gold", "plays_after_update_updates")
        super().__init__(lake, table, [self._updates])

    def sources(self) -> list[Table]:
        return [
            Table(self.lake, "silver", USERS.name),
            FirstPlays.up_to_date(self.lake),
        ]

    def arrivals(self, users: DataFrame, plays: DataFrame) -> DataFrame:
        updates = users.select(*_UPDATE_COLUMNS, LOAD).dropna(subset=_UPDATE_KEY)
        plays = plays.select("user_id", *_PLAY_COLUMNS, "batch_id")
        return updates.unionByName(plays, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_update = col("updated_at").isNotNull()
        updates = batch_df.filter(is_update).select(*_UPDATE_COLUMNS, LOAD)
        new_updates = append_deduplicated(
            updates, batch_id, self._updates, _UPDATE_KEY, [LOAD]
        )
        new_plays = batch_df.filter(~is_update).select("user_id", *_PLAY_COLUMNS)

        # Stored rows can only match after this lower bound, which lets the scans skip older batches.
        event_time = coalesce("updated_at", "stream_timestamp")
        min_event_time, max_batch_id = batch_df.agg(
            F.min(event_time).cast("string"), F.max("batch_id")
        ).first()
        lower_bound = bound(batch_df, "updated_at", min_event_time) - lit(
            FOLLOW_UP_WINDOW
        )
        old_updates = self._updates.before(batch_id).filter(
            col("updated_at") > lower_bound
        )
        plays_offset = self.table.last_notes().get("first_unread_plays", 0)
        old_plays = (
            FirstPlays(self.lake).table.before(plays_offset).select(new_plays.columns)
        )
        old_plays = _prefilter_by_update_dates(
            old_plays.filter(col("stream_timestamp") > lower_bound), new_updates
        )

        matches = _join_plays_to_updates(
            new_plays, old_updates.unionByName(new_updates)
        )
        progress = {
            "first_unread_plays": (
                plays_offset if max_batch_id is None else max_batch_id + 1
            )
        }
        matches = matches.union(_join_plays_to_updates(old_plays, new_updates))
        self.table.store_batch(batch_id, matches, notes=progress)


def _prefilter_by_update_dates(plays: DataFrame, updates: DataFrame) -> DataFrame:
    """Prune plays on dates outside their user's follow-up windows, before any shuffle."""
    window_dates = sequence(
        to_date("updated_at"), to_date(col("updated_at") + lit(FOLLOW_UP_WINDOW))
    )
    user_days = updates.select(explode(window_dates).alias("day"), "user_id")
    return prefilter_by_keys(
        plays.withColumn("day", to_date("stream_timestamp")), user_days
    ).drop("day")


def _join_plays_to_updates(plays: DataFrame, updates: DataFrame) -> DataFrame:
    played_at = col("stream_timestamp")
    updated_at = col("updated_at")
    in_window = (updated_at <= played_at) & (
        played_at < updated_at + lit(FOLLOW_UP_WINDOW)
    )
    return lookup(plays, updates.drop(LOAD), "user_id", condition=in_window).select(
        *_UPDATE_COLUMNS, *_PLAY_COLUMNS
    )
