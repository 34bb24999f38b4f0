"""Streaming ingestion of a single table from bronze to silver."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tempolake.ingest.bronze import Bronze, Delivery, sort_by_arrival
from tempolake.lake import BatchLog, Lake, Location
from tempolake.lake.erased_keys import drop_erased_rows
from tempolake.lake.table import CHECKPOINT
from tempolake.operators.conform import RESCUED_DATA, cast_or_rescue
from tempolake.operators.joins import lookup
from tempolake.operators.scd import ARRIVAL
from tempolake.parallel import parallel_map
from tempolake.silver.stored_schema import StoredSchema, evolve_schema
from tempolake.sources.literal import empty_frame, literal_frame
from tempolake.streaming.dedup import deduplicate_batch
from tempolake.streaming.runner import start_batches

_FILE_COLUMN = "_file"
_LINEAGE_COLUMNS = ("source_folder", "source_file")
_DELIVERIES_PER_BATCH = 1 << 24


@dataclass(frozen=True)
class SilverSpec:
    """Configuration for a silver table.

    table: name of both the bronze folder and the silver table.
    clean: row-level transformation. It must pass unknown columns through.
    unique_by: optional deduplication key. Only the first row per key is kept, across all batches.
    first_by: sort columns that break ties between duplicates within a delivery.
    declared: expected schema as DDL, used as a fallback until the first delivery arrives.
    rescue: always enforce the declared schema and move nonconforming data into
        `_rescued_data`. By default, the schema evolves to include new columns.
    folder: source folder that overrides the table's default bronze folder.
    trace_files: add `source_folder` (relative to the watched folder) and `source_file` for lineage.
    number_arrivals: add `_arrival`, a sequence number that increases with each delivery.
    """

    table: str
    clean: Callable[[DataFrame], DataFrame] | None = None
    unique_by: tuple[str, ...] = ()
    first_by: tuple[str, ...] = ()
    declared: str | None = None
    rescue: bool = False
    folder: str | None = None
    trace_files: bool = False
    number_arrivals: bool = False


@dataclass(frozen=True)
class SilverBatch:
    """Summary of a completed micro-batch, including the names of the deliveries it read."""

    batch_id: int
    finished_at: datetime
    rows_appended: int
    deliveries: frozenset[str]


class SilverStream:
    """Appends each new Parquet file in a table's bronze folder to silver exactly once.

    Spark's file source discovers and tracks new files. Each micro-batch then reads its files with
    their actual schema, so schema drift neither fails the stream nor loses data. The stored schema
    and checkpoint live in the table's own folder, so they cannot be shared between tables.
    """

    def __init__(self, lake: Lake, spec: SilverSpec):
        self.lake = lake
        self.spec = spec
        self.bronze = Bronze(lake, spec.table, spec.folder)
        self.table = BatchLog(lake, "silver", spec.table)

    @property
    def stored_schema(self) -> Location:
        return self.table.folder / "bronze_schema.json"

    @property
    def checkpoint(self) -> Location:
        return self.table.folder / CHECKPOINT

    def read(self) -> DataFrame:
        """Return the silver table, or an empty DataFrame before the first run."""
        if not self.table.exists():
            return empty_frame(self.lake.spark, self.expected_schema())
        return self.table.read()

    def refresh(self) -> int:
        """Process all new files, stop, and return the number of rows appended."""
        query = self.start()
        query.awaitTermination()
        if not self.table.exists():
            self.table.declare(
                self._schema_from(evolve_schema(self.stored_schema, self.bronze, ()))
            )
        self.table.refresh_catalog()
        return sum(batch.rows_appended for batch in self.batches(query))

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the stream. If `every` is set, keep it running at that trigger interval."""
        return start_batches(
            self.bronze.new_files(), self.checkpoint, self._append, every
        )

    def batches(self, query: StreamingQuery, after: int = -1) -> Iterator[SilverBatch]:
        """Yield recent batches with an ID greater than `after`, for a query returned by `start`."""
        for progress in query.recentProgress:
            batch_id = progress.batchId
            if batch_id > after and "addBatch" in progress.durationMs:
                duration = timedelta(
                    milliseconds=progress.durationMs["triggerExecution"]
                )
                finished_at = datetime.fromisoformat(progress.timestamp) + duration
                metadata = self.table.notes(batch_id)
                delivery_names = frozenset(metadata.get("deliveries", ()))
                yield SilverBatch(
                    batch_id, finished_at, metadata.get("rows", 0), delivery_names
                )

    def deliveries_read(self) -> set[str]:
        """Return the names of the deliveries already loaded into the table."""
        table = self.table
        return {
            name
            for batch_id in table.batch_ids()
            for name in table.notes(batch_id)["deliveries"]
        }

    def expected_schema(self) -> StructType:
        """Return the schema the table would have if built from the current bronze files."""
        deliveries = () if self.spec.rescue else self.bronze.deliveries()
        return self._schema_from(StoredSchema().absorb(self.bronze, deliveries).schema)

    def _schema_from(self, source_schema: StructType) -> StructType:
        """Derive the output schema from `source_schema`, or from the declared schema if it is empty."""
        df = self._cleaned(
            empty_frame(self.lake.spark, source_schema or self._declared())
        )
        return self._final(
            self._with_origins(df.withColumn(_FILE_COLUMN, lit("")), {}, {})
        ).schema

    def _append(self, files_df: DataFrame, batch_id: int) -> None:
        paths = {row.file_path: row.path for row in files_df.collect()}
        deliveries = {
            delivery.name: delivery
            for delivery in map(self.bronze.delivery_at, paths.values())
        }
        if not deliveries:
            return
        df = self._read(list(deliveries.values()))
        sorted_deliveries = sort_by_arrival(deliveries.values())
        offset = batch_id * _DELIVERIES_PER_BATCH
        arrival_numbers = {
            delivery.name: number
            for number, delivery in enumerate(sorted_deliveries, offset)
        }
        df = drop_erased_rows(self.lake, self._with_origins(df, paths, arrival_numbers))
        if self.spec.unique_by:
            order_by = [ARRIVAL, *self.spec.first_by]
            df = deduplicate_batch(
                df, batch_id, self.table, self.spec.unique_by, order_by
            )
        observation = Observation()
        observed_df = self._final(df).observe(observation, count("*").alias("rows"))
        self.table.store_batch(
            batch_id, observed_df, observation, {"deliveries": list(arrival_numbers)}
        )

    def _read(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return cleaned rows with their file paths. Rescue mode reads each file schema separately."""
        bronze = self.bronze
        if self.spec.rescue:
            groups = bronze.by_layout(deliveries).values()
            raw_dfs = [
                bronze.read(bronze.infer_schema(group[0]), group) for group in groups
            ]
        else:
            raw_dfs = [
                bronze.read(
                    evolve_schema(self.stored_schema, bronze, deliveries), deliveries
                )
            ]
        file_path = col("_metadata.file_path")
        cleaned_dfs = [
            self._cleaned(df).withColumn(_FILE_COLUMN, file_path) for df in raw_dfs
        ]
        return reduce(DataFrame.unionByName, cleaned_dfs)

    def _with_origins(
        self,
        df: DataFrame,
        paths: Mapping[str, str],
        arrival_numbers: Mapping[str, int],
    ) -> DataFrame:
        """Add the arrival sequence number and, if `trace_files` is set, the lineage columns."""
        spec = self.spec
        needs_arrival_lookup = len(arrival_numbers) > 1 and (
            spec.unique_by or spec.number_arrivals
        )
        if not (needs_arrival_lookup or spec.trace_files):
            return df.withColumn(
                ARRIVAL, lit(min(arrival_numbers.values(), default=0)).cast("long")
            )
        lineage_rows = []
        for file_path, path in paths.items():
            folder, _, file_name = path.removeprefix(
                f"{self.bronze.folder.uri}/"
            ).rpartition("/")
            lineage_rows.append(
                (
                    file_path,
                    arrival_numbers[self.bronze.delivery_at(path).name],
                    folder,
                    file_name,
                )
            )
        ddl = f"{_FILE_COLUMN} STRING, {ARRIVAL} BIGINT, {_LINEAGE_COLUMNS[0]} STRING, {_LINEAGE_COLUMNS[1]} STRING"
        lineage_df = literal_frame(self.lake.spark, lineage_rows, ddl)
        return lookup(
            df,
            lineage_df if spec.trace_files else lineage_df.drop(*_LINEAGE_COLUMNS),
            _FILE_COLUMN,
            "left",
        )

    def _final(self, df: DataFrame) -> DataFrame:
        return (
            df.drop(_FILE_COLUMN)
            if self.spec.number_arrivals
            else df.drop(_FILE_COLUMN, ARRIVAL)
        )

    def _cleaned(self, df: DataFrame) -> DataFrame:
        if self.spec.rescue:
            df = cast_or_rescue(df, self._declared())
        else:
            df = df.drop(RESCUED_DATA)
        return self.spec.clean(df) if self.spec.clean else df

    def _declared(self) -> StructType:
        if self.spec.declared is None:
            raise ValueError(
                f"{self.spec.table} needs a declared schema or a first delivery"
            )
        return StructType.fromDDL(self.spec.declared)


def refresh_silver(lake: Lake, specs: Sequence[SilverSpec]) -> dict[str, int]:
    """Refresh the tables in parallel, wait for all, and return the appended row count per table."""
    row_counts = parallel_map(
        lake.spark, lambda spec: SilverStream(lake, spec).refresh(), specs
    )
    return {spec.table: row_count for spec, row_count in zip(specs, row_counts)}
