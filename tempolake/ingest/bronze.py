"""Bronze layer: raw data, stored in one folder per table.

Contains the lake's own extracts and any Parquet files added by external writers.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tempolake.lake import Draft, Lake, Location
from tempolake.lake.location import ParquetFooter
from tempolake.parallel import parallel_map
from tempolake.sources.literal import empty_frame

_CONTROL_SUFFIX = "_cdc"
_EXTRACT_NAME_PATTERN = re.compile(r".+_[0-9]{8}T[0-9]{12}Z_[0-9a-f]{8}")
_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_MANIFEST = "_extract.json"
_RUN_TIME_FORMAT = "%Y%m%dT%H%M%S%fZ"


@dataclass(frozen=True)
class Extract:
    """The Parquet files from one run, in a folder named `<table>_<run time>_<layout>`.

    `layout` is a short schema fingerprint, so readers can detect schema drift from the name alone.
    """

    location: Location

    @property
    def name(self) -> str:
        return self.location.name

    @property
    def written_at(self) -> datetime:
        return datetime.strptime(self.name.split("_")[-2], _RUN_TIME_FORMAT).replace(
            tzinfo=UTC
        )

    @property
    def layout(self) -> str:
        return self.name.split("_")[-1]

    @cached_property
    def manifest(self) -> dict[str, Any]:
        """Metrics collected during the write. Empty for files adopted without a manifest."""
        return (self.location / _MANIFEST).read_json() or {}

    @cached_property
    def rows(self) -> int:
        row_count = self.manifest.get("rows")
        return row_count or sum(file.footer().rows for file in self.location.files())


@dataclass(frozen=True)
class ExternalFile:
    """An externally written Parquet file, named by its path relative to the table folder."""

    location: Location
    name: str

    @cached_property
    def written_at(self) -> datetime:
        return self.location.modified_at()

    @property
    def layout(self) -> str:
        return hashlib.sha256(self._footer.layout.encode()).hexdigest()[:16]

    @property
    def rows(self) -> int:
        return self._footer.rows

    @cached_property
    def _footer(self) -> ParquetFooter:
        return self.location.footer()


Delivery = Extract | ExternalFile


class Bronze:
    """Append-only storage for one table's deliveries, each of which is published atomically.

    Data is stored in `bronze/<table>` unless `folder` is given.
    """

    def __init__(self, lake: Lake, table: str, folder: str | None = None):
        self.spark = lake.spark
        self.table = table
        self.folder = lake.root / "bronze" / table
        if folder:
            self.folder = Location(lake.spark, folder).absolute()
        self.control = lake.root / "bronze" / f"{table}{_CONTROL_SUFFIX}"

    @staticmethod
    def tables(lake: Lake) -> list[str]:
        """List the table names in the lake's bronze layer, excluding control folders."""
        return [
            name for name in lake.tables("bronze") if not name.endswith(_CONTROL_SUFFIX)
        ]

    def exists(self) -> bool:
        return self.folder.exists()

    def tally(self) -> DataFrame:
        """Return a DataFrame whose `rows` column sums to the table's row count."""
        reader = self.spark.read.schema("_no_column INT").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.pattern).select(lit(1).alias("rows"))

    def extracts(self) -> list[Extract]:
        """List the published extracts, oldest first."""
        entries = self.folder.children()
        return [
            Extract(entry)
            for entry in entries
            if _EXTRACT_NAME_PATTERN.fullmatch(entry.name)
        ]

    def deliveries(self) -> list[Delivery]:
        """List all extracts and external files, including files in nested folders."""
        return [
            self.delivery_at(path.uri)
            for entry in self.folder.children()
            for path in (
                [entry]
                if _EXTRACT_NAME_PATTERN.fullmatch(entry.name)
                else entry.files()
            )
        ]

    def delivery_at(self, path: str) -> Delivery:
        """Resolve a path in the table folder to its extract or external file."""
        relative_path = path.removeprefix(f"{self.folder.uri}/")
        top_level_name = relative_path.partition("/")[0]
        if _EXTRACT_NAME_PATTERN.fullmatch(top_level_name):
            return Extract(self.folder / top_level_name)
        return ExternalFile(self.folder / relative_path, relative_path)

    def by_layout(self, deliveries: Sequence[Delivery]) -> dict[str, list[Delivery]]:
        """Group deliveries by schema fingerprint, oldest first. Footers are read in parallel."""
        external_files = [
            delivery for delivery in deliveries if isinstance(delivery, ExternalFile)
        ]
        parallel_map(
            self.spark, lambda file: (file.layout, file.written_at), external_files
        )
        groups = {}
        for delivery in sort_by_arrival(deliveries):
            groups.setdefault(delivery.layout, []).append(delivery)
        return groups

    def publish(
        self, df: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> Extract | None:
        """Publish `df` as a new extract, or return None without publishing if it is empty.

        The aggregates in `metrics` are computed during the write and saved in the manifest.
        """
        observation = Observation()
        agg_exprs = [column.alias(name) for name, column in (metrics or {}).items()]
        with Draft(self.control) as draft:
            self.write_files(
                df.observe(observation, count("*").alias("rows"), *agg_exprs), draft
            )
            if not observation.get["rows"]:
                return None
            (draft / _MANIFEST).write_json(observation.get)
            return self.adopt(draft, df.schema)

    def adopt(self, source_folder: Location, schema: StructType) -> Extract:
        """Publish a fully written folder of Parquet files as the latest extract."""
        extract = Extract(self.folder / self._next_name(schema))
        source_folder.publish_as(extract.location)
        return extract

    def write_files(self, df: DataFrame, folder: Location) -> None:
        """Write an extract's files to a staging folder that is not yet visible to readers."""
        folder.write_rows(df, packed=True)

    def infer_schema(self, delivery: Delivery) -> StructType:
        """Infer a delivery's schema from the footer of one of its files."""
        return self.spark.read.parquet(delivery.location.pattern).schema

    def read(
        self, schema: StructType, deliveries: Sequence[Delivery] | None = None
    ) -> DataFrame:
        """Read the given deliveries (all by default). Columns missing from a file are null."""
        selected = self.deliveries() if deliveries is None else deliveries
        if not selected:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(d.location.pattern for d in selected)
        )

    def new_files(self) -> DataFrame:
        """Stream the `path` and `_metadata.file_path` of each new, non-empty file.

        Files are picked up regardless of age. Spark ignores names that start with `_` or `.`, so
        writers can use those prefixes for in-progress files.
        """
        self.folder.make_folder()
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        recursive_reader = reader.options(
            recursiveFileLookup=True, maxFileAge="999999d"
        )
        files_df = recursive_reader.load(self.folder.pattern).filter("length > 0")
        return files_df.select("path", "_metadata.file_path")

    def _next_name(self, schema: StructType) -> str:
        """Build an extract name that sorts in publish order, even if the clock moves backwards."""
        lower_bounds = [
            last.written_at + timedelta.resolution for last in self.extracts()[-1:]
        ]
        run_time = max([datetime.now(UTC), *lower_bounds])
        return (
            f"{self.table}_{run_time.strftime(_RUN_TIME_FORMAT)}_{fingerprint(schema)}"
        )


def fingerprint(schema: StructType) -> str:
    """Return the short schema hash used in extract names."""
    return hashlib.sha256(schema.simpleString().encode()).hexdigest()[:8]


def sort_by_arrival(deliveries: Iterable[Delivery]) -> list[Delivery]:
    return sorted(deliveries, key=lambda delivery: (delivery.written_at, delivery.name))
