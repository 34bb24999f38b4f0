"""Reader for a directory of change logs, with one `<table>.parquet` per table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tempolake.model import LOAD, PLAYS, Feed, StarTable
from tempolake.operators import scd
from tempolake.operators.ranking import first_per_key


class Dataset:
    """Reads source tables in full or by load, and provides common views of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, feed: Feed) -> DataFrame:
        """Return all rows of the feed."""
        return self.spark.read.schema(feed.ddl).parquet(
            f"{self.folder}/{feed.name}.parquet"
        )

    def keyed(self, table: StarTable) -> DataFrame:
        """Return all rows with a non-null key."""
        return self.read(table).filter(col(table.key).isNotNull())

    def first_delivered(self, table: StarTable) -> DataFrame:
        """Return the earliest loaded row for each key."""
        return first_per_key(self.keyed(table), [table.key], [LOAD])

    def current(self, table: StarTable) -> DataFrame:
        """Return the latest row for each key."""
        return scd.current_rows(self.keyed(table), table.changes).drop(LOAD)

    def history(self, table: StarTable) -> DataFrame:
        """Return every version of each key with its validity period (SCD Type 2)."""
        return scd.history(self.keyed(table), table.changes).drop(LOAD)

    def plays(self) -> DataFrame:
        """Return the latest version of each play that has a timestamp."""
        return self.current(PLAYS)

    def through(self, feed: Feed, load_no: int) -> DataFrame:
        """Return the rows of all loads up to and including `load_no`."""
        return self.read(feed).filter(col(LOAD) <= load_no)

    def delivered_in(self, feed: Feed, load_no: int) -> DataFrame:
        """Return the rows of a single load."""
        return self.read(feed).filter(col(LOAD) == load_no)

    def load_numbers(self, *feeds: Feed) -> list[int]:
        """Return the sorted, distinct load numbers across the given feeds."""
        loads_df = reduce(
            DataFrame.union, (self.read(feed).select(LOAD) for feed in feeds)
        )
        return sorted(load_no for (load_no,) in loads_df.distinct().collect())
