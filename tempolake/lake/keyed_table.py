"""Merge-on-read upserts using append-only Parquet and a view. Write cost scales with batch size."""

from collections.abc import Callable, Sequence
from threading import RLock

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import BooleanType, LongType, StructType

from tempolake.lake.batch_log import BatchLog
from tempolake.lake.location import Draft, Location
from tempolake.lake.schemas import merge_schemas
from tempolake.lake.table import Lake
from tempolake.operators.bloom import BloomFilter
from tempolake.operators.narrowing import matching

REVISION, RETIRED = "_revision", "_retired"
# Tombstones are counted at write time. Readers broadcast their keys up to this limit.
MAX_BROADCAST_RETIRED = 1_000_000
# Above that limit, readers broadcast a Bloom filter if at most this fraction of rows is tombstoned.
MAX_FILTERED_SHARE = 0.25
# Auto-compaction runs once the tombstone count exceeds both the live row count and this threshold.
MIN_FOLDED_ROWS = 100_000

_METADATA_SCHEMA = StructType().add(REVISION, LongType()).add(RETIRED, BooleanType())
# Spark replaces a view by dropping and recreating it, so other threads must not read it meanwhile.
_VIEW_LOCK = RLock()


class KeyedTable(BatchLog):
    """A merge-on-read table that upserts batches of changes by key.

    `combine` reduces each key's changes to its output rows. It must be associative: replacing any
    subset of the changes with its combined output must give the same result.

    A merge never updates rows in place. It appends one revision to `<name>_merged`, containing the
    new rows for the affected keys and a tombstone (a copy flagged `_retired`) for each replaced
    row. The view `<name>` filters out tombstoned rows, and compaction removes them permanently.
    The view also excludes the `hidden` columns and rows where any existing `hidden_if` column is
    true.
    """

    def __init__(
        self,
        lake: Lake,
        layer: str,
        name: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        hidden: Sequence[str] = (),
        hidden_if: Sequence[str] = (),
    ):
        super().__init__(lake, layer, f"{name}_merged")
        self.view = f"{self.database}.{name}"
        self.keys = list(keys)
        self.combine = combine
        self._hidden = {
            name.lower() for name in (*hidden, *hidden_if, REVISION, RETIRED)
        }
        self._hidden_if = hidden_if
        self._viewed_as = None

    def declare(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        super().declare(merge_schemas(schema, _METADATA_SCHEMA), partition_by)

    def read(self) -> DataFrame:
        """Refresh and read the view."""
        with _VIEW_LOCK:
            self.refresh_catalog()
            return self.spark.table(self.view)

    def refresh_catalog(self) -> None:
        super().refresh_catalog()
        view_definition = self._registered_as, self._view_query()
        if view_definition != self._viewed_as:
            with _VIEW_LOCK:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.view} AS {view_definition[1]}"
                )
            self._viewed_as = view_definition

    def tally(self) -> DataFrame:
        count_delta = when(col(RETIRED), -1).otherwise(1)
        return self.files().filter(self._is_shown()).select(count_delta.alias("rows"))

    def has_merged(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been merged."""
        last_merged_id = self._totals()["batch_id"]
        return last_merged_id is not None and batch_id <= last_merged_id

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch exactly once. Batches must arrive in increasing ID order."""
        self.revise(
            batch_id, changes, lambda rows: matching(rows, changes.select(self.keys))
        )

    def revise(
        self,
        batch_id: int,
        changes: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like `merge`, but `row_filter` selects the existing rows to combine with the changes."""

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            union_df = changes.unionByName(existing_df, allowMissingColumns=True)
            return self.combine(union_df.select(changes.columns))

        if self.last_batch() is None:
            self._append_revision(batch_id, self.combine(changes))
        elif not self.has_merged(batch_id):
            self._replace(batch_id, row_filter, apply_changes)

    def rebuild(self, keys: DataFrame, changes: DataFrame) -> None:
        """Recompute the given keys from `changes` alone, replacing their existing rows."""
        new_df = self.combine(matching(changes, keys))
        self._replace(
            self._totals()["batch_id"],
            lambda rows: matching(rows, keys),
            lambda _: new_df,
        )

    def last_revision(self) -> DataFrame:
        """Return the new rows and tombstones (flagged `_retired`) written by the latest merge."""
        return self.batch(self.last_batch())

    def in_force(
        self, row_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the live rows, including hidden ones, optionally filtered by `row_filter`."""
        if row_filter is None:
            super().refresh_catalog()
            return self.spark.sql(self._query(self.schema.names, "true"))
        # The filter selects a row together with its tombstone, so no other tombstones are needed.
        revision_window = Window.partitionBy(*self.keys, REVISION)
        df = row_filter(self.files()).withColumn(
            RETIRED, F.max(RETIRED).over(revision_window)
        )
        return df.filter(~col(RETIRED))

    def rows_to_keep(self) -> DataFrame:
        return self.in_force()

    def take_compacted(
        self, source_folder: Location, schema: StructType, rows: int
    ) -> None:
        self._restart_from(
            source_folder, self._totals() | {"added": rows, "retired": 0}
        )

    def _replace(
        self,
        batch_id: int,
        row_filter: Callable[[DataFrame], DataFrame],
        build_replacement: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._fold_if_mostly_retired()
        existing_df = self.in_force(row_filter).persist()
        try:
            self._append_revision(batch_id, build_replacement(existing_df), existing_df)
        finally:
            existing_df.unpersist()

    def _append_revision(
        self, batch_id: int, new_df: DataFrame, old_df: DataFrame | None = None
    ) -> None:
        revision = (self.last_batch() or 0) + 1
        prior_totals = self._totals()
        observation = Observation()
        df = new_df.withColumns(
            {REVISION: lit(revision).cast("long"), RETIRED: lit(False)}
        )
        if old_df is not None:
            df = df.unionByName(
                old_df.withColumn(RETIRED, lit(True)), allowMissingColumns=True
            )

        def build_total(name: str, condition: Column) -> Column:
            return (count_if(condition) + prior_totals[name]).alias(name)

        is_tombstone = col(RETIRED)
        df = df.observe(
            observation,
            build_total("added", ~is_tombstone),
            build_total("retired", is_tombstone),
        )
        self.store_batch(revision, df, observation, {"batch_id": batch_id})

    def _fold_if_mostly_retired(self) -> None:
        totals = self._totals()
        live_count = totals["added"] - totals["retired"]
        if totals["retired"] > max(live_count, MIN_FOLDED_ROWS):
            with Draft(self.home) as draft:
                draft.write_rows(self.rows_to_keep())
                self.take_compacted(draft, self.schema, live_count)

    def _totals(self) -> dict:
        """Return the last merged batch ID and the added and tombstone counts since compaction."""
        return self.last_notes() or {"batch_id": None, "added": 0, "retired": 0}

    def _is_shown(self) -> str:
        flags = [f"`{name}`" for name in self.schema.names if name in self._hidden_if]
        return f"NOT ({' OR '.join(flags) or 'false'})"

    def _view_query(self) -> str:
        visible_columns = [
            name for name in self.schema.names if name.lower() not in self._hidden
        ]
        return self._query(visible_columns, self._is_shown())

    def _query(self, columns: Sequence[str], condition: str) -> str:
        """Build SQL that selects `columns` from the live rows matching `condition`.

        If tombstones are too numerous to broadcast but cover a small fraction of the table, only
        rows that pass a Bloom filter of the tombstone keys are shuffled for the anti join.
        """
        totals = self._totals()
        projection = ", ".join(f"`{name}`" for name in columns)
        join_keys = [f"`{name}`" for name in (*self.keys, REVISION)]
        base = f"(SELECT * FROM {self.name} WHERE NOT {RETIRED} AND {condition}) AS own"
        tombstones = (
            f"(SELECT {', '.join(join_keys)} FROM {self.name} WHERE {RETIRED}) AS gone"
        )
        join_condition = " AND ".join(
            f"own.{name} <=> gone.{name}" for name in join_keys
        )
        anti_join = f"LEFT ANTI JOIN {tombstones} ON {join_condition}"
        if totals["retired"] <= MAX_BROADCAST_RETIRED:
            return f"SELECT /*+ BROADCAST(gone) */ {projection} FROM {base} {anti_join}"
        if totals["retired"] > totals["added"] * MAX_FILTERED_SHARE:
            return f"SELECT /*+ MERGE(gone) */ {projection} FROM {base} {anti_join}"
        bloom = BloomFilter(join_keys, totals["retired"])
        hint = "/*+ BROADCAST(slots) */"
        slots = f"(SELECT {bloom.slot}, {bloom.bits} FROM {tombstones} GROUP BY ALL) AS slots"
        candidates = f"(SELECT {hint} * FROM {base} LEFT SEMI JOIN {slots} ON {bloom.passes}) AS own"
        return (
            f"SELECT {hint} {projection} FROM {base} LEFT ANTI JOIN {slots} ON {bloom.passes} "
            f"UNION ALL SELECT /*+ MERGE(gone) */ {projection} FROM {candidates} {anti_join}"
        )
