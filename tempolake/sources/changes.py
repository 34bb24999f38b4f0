"""Source tables that support incremental reads from a high-water mark.

Bounds are strings in Spark's display format, such as `2025-12-31 19:30:00.25`.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


class ChangeSource(Protocol):
    """A source table that may receive new rows while it is being read."""

    def everything(self, column: str) -> DataFrame:
        """Return all rows, including those where the change-tracking `column` is null."""

    def changes(self, column: str, after: str | None) -> DataFrame:
        """Return rows where `column` is strictly greater than `after`, or non-null if `after` is None.

        Newer rows that arrive after this call must be excluded. Reading only some of them could
        advance the high-water mark past rows that an earlier part of the read missed.
        """


class FrameSource:
    """A file-backed DataFrame source. Spark lists the files once, so files added later aren't read."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def everything(self, column: str) -> DataFrame:
        return self.rows

    def changes(self, column: str, after: str | None) -> DataFrame:
        if after is None:
            return self.rows.filter(col(column).isNotNull())
        return self.rows.filter(col(column) > bound(self.rows, column, after))


def bound(rows: DataFrame, column: str, value: str | None) -> Column:
    """Cast a bound to the column's data type to allow predicate pushdown."""
    return lit(value).cast(rows.select(column).schema[0].dataType)
