"""Base class for gold tables updated incrementally from the silver play stream."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tempolake.lake import BatchLog, Lake, Table
from tempolake.model import LOAD, PLAYS
from tempolake.streaming.dedup import append_deduplicated
from tempolake.streaming.runner import resolve_checkpoint, run_batches


class LiveTable(ABC):
    """A materialized table that each run updates with the rows newly appended to silver.

    `state_tables` lists the auxiliary tables that hold the job's state between micro-batches.
    """

    columns: str

    def __init__(self, lake: Lake, table: Table, state_tables: Sequence[Table] = ()):
        self.lake = lake
        self.table = table
        self._state = state_tables

    def sources(self) -> list[Table]:
        """Return the source tables, first refreshing any that this job maintains."""
        return [Table(self.lake, "silver", PLAYS.name)]

    @abstractmethod
    def arrivals(self, *streams: DataFrame) -> DataFrame:
        """Build the input stream from one streaming DataFrame per table in `sources`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of `arrivals`. Implementations must be idempotent."""

    def refresh(self) -> None:
        """Process all data that arrived since the last run, then stop."""
        sources = self.sources()
        checkpoint = resolve_checkpoint(sources, [self.table, *self._state])
        self.table.declare(StructType.fromDDL(self.columns))
        stream_df = self.arrivals(*(source.stream() for source in sources))
        run_batches(stream_df, checkpoint, self.apply)
        self.table.refresh_catalog()

    def read(self) -> DataFrame:
        return self.table.read()


class FirstPlays(LiveTable):
    """The first delivered version of each play, read by all tables that ignore corrections."""

    columns = (
        "stream_id BIGINT, user_id BIGINT, track_id BIGINT, listen_duration INT, "
        "stream_timestamp TIMESTAMP_NTZ, load_no INT, batch_id BIGINT"
    )

    def __init__(self, lake: Lake):
        super().__init__(lake, BatchLog(lake, "gold", "first_plays"))

    @classmethod
    def up_to_date(cls, lake: Lake) -> BatchLog:
        """Refresh the table with all plays currently in silver and return it."""
        first_plays = cls(lake)
        first_plays.refresh()
        return first_plays.table

    def arrivals(self, plays: DataFrame) -> DataFrame:
        return plays.select(StructType.fromDDL(self.columns).names[:-1])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        append_deduplicated(tagged_df, batch_id, self.table, [PLAYS.key], [LOAD])
