"""Parquet tables that are registered by name in the session's catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tempolake.lake.location import Draft, Location
from tempolake.lake.schemas import merge_schemas
from tempolake.scratch import scratch_folder

# A stream that ingests from outside the lake stores its checkpoint alongside the table's data.
CHECKPOINT = "checkpoint"

_COMMENT_PREFIX = "tempolake definition "
_FOLLOWED = "followed"


class Lake:
    """A lake root with one subdirectory and one catalog database `<name>_<layer>` per layer."""

    def __init__(self, spark: SparkSession, root: str, name: str = "tempolake"):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty, uniquely named lake in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark), f"tempolake_{uuid4().hex[:12]}")

    def tables(self, layer: str) -> list[str]:
        """List the names of the tables stored in a layer."""
        return [table_dir.name for table_dir in (self.root / layer).children()]


@dataclass(frozen=True)
class _TableDefinition:
    """Table metadata stored in `table.json`, including the active generation and its schema."""

    generation: int = 1
    fields: list[dict[str, Any]] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    append_only: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.fields})


class Table:
    """A named external table. Assumes a single writer at a time.

    The definition is stored alongside the data, so a session with a non-persistent or stale
    catalog can re-register the table. Data and associated state are stored in a numbered
    generation directory. Replacing the definition switches the table to another generation.
    """

    _append_only = False

    def __init__(self, lake: Lake, layer: str, name: str):
        self.spark = lake.spark
        self.database = f"{lake.name}_{layer}"
        self.name = f"{self.database}.{name}"
        self.home = lake.root / layer / name
        self._document = self.home / "table.json"
        self._registered_as = None
        self._registered_partitions = set()

    @property
    def folder(self) -> Location:
        """The directory of the active generation."""
        return self._generation(self._definition().generation)

    @property
    def data(self) -> Location:
        return self.folder / "data"

    @property
    def schema(self) -> StructType:
        return self._definition().schema

    @property
    def partition_by(self) -> list[str]:
        return self._definition().partition_by

    @property
    def can_move(self) -> bool:
        """Whether the data files can be safely rewritten. Streams track existing files by name."""
        is_streamed = any(
            (self.folder / name).exists() for name in (_FOLLOWED, CHECKPOINT)
        )
        return not is_streamed and self._definition().append_only == self._append_only

    def exists(self) -> bool:
        return bool(self._definition().fields)

    def partitions(self) -> dict[str, Location]:
        """Map each partition value, as a string, to its directory."""
        return {
            unquote(path.name.partition("=")[2]): path for path in self.data.children()
        }

    def read(self) -> DataFrame:
        """Refresh the catalog entry and read the full table."""
        self.refresh_catalog()
        return self.spark.table(self.name)

    def files(self, *paths: Location) -> DataFrame:
        """Read the table's data files, or only those under `paths`, bypassing the catalog."""
        definition = self._definition()
        paths = paths or [self._generation(definition.generation) / "data"]
        reader = self.spark.read.option(
            "recursiveFileLookup", not definition.partition_by
        )
        return reader.schema(definition.schema).parquet(
            *(path.pattern for path in paths)
        )

    def tally(self) -> DataFrame:
        """Return a DataFrame whose `rows` column sums to the row count of `read`."""
        return self.files().select(lit(1).alias("rows"))

    def refresh_catalog(self) -> None:
        """Sync the session's catalog with storage, including writes by other processes."""
        self._register()
        partitions = set(self.partitions()) if self.partition_by else set()
        if partitions != self._registered_partitions:
            self.spark.catalog.recoverPartitions(self.name)
            self._registered_partitions = partitions
        self.spark.catalog.refreshTable(self.name)

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        self._register()
        (self.folder / _FOLLOWED).create_marker()
        return self.spark.readStream.table(self.name)

    def declare(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the table if it does not exist, or merge `schema` into its current schema."""
        stored = self._definition()
        partition_cols = stored.partition_by if stored.fields else partition_by
        self._define(
            stored.generation, merge_schemas(stored.schema, schema), partition_cols
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to an existing table, casting to the table's column types."""
        self._aligned(df).write.insertInto(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Readers see the old data until the write completes."""
        with Draft(self.home) as staging:
            staging.write_rows(df)
            self.switch_to(staging, df.schema, ())

    def rows_to_keep(self) -> DataFrame:
        """Return the rows that compaction must retain."""
        return self.files()

    def take_compacted(
        self, source_dir: Location, schema: StructType, row_count: int
    ) -> None:
        """Publish the compacted `rows_to_keep`, partitioned by the last column of `schema`."""
        self.switch_to(source_dir, schema, schema.names[-1:])

    def switch_to(
        self,
        source_dir: Location,
        schema: StructType,
        partition_by: Sequence[str],
        subdir: str = "",
    ) -> None:
        """Publish a fully written Parquet directory as the active generation, keeping old files."""
        generation = self._unused_generation()
        source_dir.publish_as(self._generation(generation) / "data" / subdir)
        self._define(generation, schema, partition_by)

    def start_over(self) -> None:
        """Atomically reset the table's data, schema and checkpoint state, keeping old files."""
        self._document.replace_json(asdict(_TableDefinition(self._unused_generation())))

    def superseded(self) -> list[Location]:
        """List the inactive generation directories, for use by retention cleanup."""
        active = self._definition().generation
        return [
            self._generation(number)
            for number in self._generations()
            if number != active
        ]

    def _generation(self, number: int) -> Location:
        return self.home / f"v{number}"

    def _generations(self) -> list[int]:
        numbers = (child.name.removeprefix("v") for child in self.home.children())
        return sorted(int(number) for number in numbers if number.isdigit())

    def _unused_generation(self) -> int:
        return max([self._definition().generation, *self._generations()]) + 1

    def _definition(self) -> _TableDefinition:
        return _TableDefinition(**(self._document.read_json() or {}))

    def _define(
        self, generation: int, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        fields = schema.toNullable().jsonValue()["fields"]
        stored = self._definition()
        append_only = self._append_only or stored.append_only
        definition = _TableDefinition(
            generation, fields, list(partition_by), append_only
        )
        if definition != stored:
            self._document.replace_json(asdict(definition))
        self._register()

    def _aligned(self, df: DataFrame) -> DataFrame:
        self._register()
        return df.select(self.spark.table(self.name).columns)

    def _register(self) -> None:
        """Register the table in the catalog, unless its entry is already up to date."""
        definition = self._definition()
        if not definition.fields:
            raise LookupError(
                f"table {self.name} has not been created in {self.home.uri}"
            )
        digest = hashlib.sha256(f"{self.home.uri} {definition}".encode()).hexdigest()
        comment = _COMMENT_PREFIX + digest[:12]
        if comment == self._registered_as:
            return
        if comment != self._catalog_comment():
            self._create_entry(definition, comment)
        self._registered_as, self._registered_partitions = comment, set()

    def _catalog_comment(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        comment = self.spark.catalog.getTable(self.name).description or ""
        if not comment.startswith(_COMMENT_PREFIX):
            raise ValueError(
                f"the catalog has a table {self.name} that isn't part of a lake"
            )
        return comment

    def _create_entry(self, definition: _TableDefinition, comment: str) -> None:
        data_dir = self._generation(definition.generation) / "data"
        data_dir.make_folder()
        if partition_cols := ", ".join(
            f"`{column}`" for column in definition.partition_by
        ):
            layout_clause = f"PARTITIONED BY ({partition_cols})"
        else:
            layout_clause = "OPTIONS (recursiveFileLookup 'true')"
        db_location = _to_sql_literal(self.home.parent.uri)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {db_location}"
        )
        # A stale entry is also an external table, so dropping it does not delete its files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({definition.schema.toDDL()}) USING parquet {layout_clause} "
            f"LOCATION {_to_sql_literal(data_dir.uri)} COMMENT {_to_sql_literal(comment)}"
        )
        if partition_cols and data_dir.children():
            self.spark.catalog.recoverPartitions(self.name)


def _to_sql_literal(text: str) -> str:
    """Quote and escape `text` as a SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
