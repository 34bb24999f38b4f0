"""Incremental sessionization of plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tempolake.functions.calendar import time_bucket
from tempolake.functions.listening import SESSION_GAP
from tempolake.lake import KeyedTable, Lake, Table
from tempolake.operators.narrowing import matching
from tempolake.operators.sequences import merge_intervals
from tempolake.streaming.live_table import FirstPlays, LiveTable


class Sessions(LiveTable):
    """Groups the first delivered version of each play into sessions, including open sessions.

    A play may arrive arbitrarily late and extend an existing session or merge two. No watermark
    could safely close a session, so sessions are stored in a table rather than in streaming state.
    Each micro-batch recomputes only the sessions close in time to a new play by the same user.
    """

    columns = (
        "user_id BIGINT, session_start TIMESTAMP_NTZ, last_play TIMESTAMP_NTZ, plays BIGINT, "
        "total_listen_duration BIGINT"
    )

    def __init__(self, lake: Lake):
        table = KeyedTable(
            lake, "gold", "sessions", ["user_id", "session_start"], _merge_sessions
        )
        super().__init__(lake, table)

    def sources(self) -> list[Table]:
        return [FirstPlays.up_to_date(self.lake)]

    def arrivals(self, plays: DataFrame) -> DataFrame:
        return _to_single_play_sessions(plays)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        play_buckets = batch_df.select(_slot("session_start").alias("slot"), "user_id")

        def find_affected_sessions(sessions: DataFrame) -> DataFrame:
            bucket_range = sequence(_slot("session_start") - 1, _slot("last_play") + 1)
            session_buckets = sessions.withColumn("slot", explode(bucket_range))
            return matching(session_buckets, play_buckets).drop("slot").distinct()

        self.table.revise(batch_id, batch_df, find_affected_sessions)


def _slot(timestamp_column: str) -> Column:
    return time_bucket(col(timestamp_column), SESSION_GAP)


def _to_single_play_sessions(plays: DataFrame) -> DataFrame:
    """Convert each play with a non-null user ID and timestamp into a single-play session."""
    return plays.dropna(subset=["user_id", "stream_timestamp"]).select(
        "user_id",
        col("stream_timestamp").alias("session_start"),
        col("stream_timestamp").alias("last_play"),
        lit(1).cast("long").alias("plays"),
        col("listen_duration").cast("long").alias("total_listen_duration"),
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    sum_columns = ["plays", "total_listen_duration"]
    return merge_intervals(
        sessions, "user_id", "session_start", "last_play", SESSION_GAP, sum_columns
    )
