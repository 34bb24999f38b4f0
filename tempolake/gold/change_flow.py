"""Incremental updates to gold SCD tables from a silver change log."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from tempolake.gold.staging import Staging
from tempolake.lake import BatchLog, KeyedTable, Lake, Table
from tempolake.operators import scd
from tempolake.operators.expectations import Rules, expect_or_drop
from tempolake.operators.joins import fits_broadcast
from tempolake.operators.ranking import first_per_new_key
from tempolake.parallel import run_in_parallel
from tempolake.scratch import materialize
from tempolake.streaming.runner import resolve_checkpoint, run_batches


@dataclass(frozen=True)
class DeleteFeed:
    """A silver table of delete events, each with key columns and a deletion timestamp."""

    table: str
    deleted_at: str = "deleted_at"


@dataclass(frozen=True)
class FlowSpec:
    """Configuration for loading a gold table from a silver source.

    changes: how changes are keyed and sequenced. If None, rows are staged but not merged.
    keep_history: keep every version (SCD type 2) instead of the latest row per key (type 1).
    rules: data quality rules, enforced before staging and again on the target.
    """

    source: str
    target: str
    changes: scd.ChangeSpec | None
    keep_history: bool = False
    rules: Rules = field(default_factory=dict)
    deletes: DeleteFeed | None = None


class StagedFlow:
    """Stages the rows newly appended to silver. Its target is the staging table itself."""

    def __init__(self, lake: Lake, spec: FlowSpec):
        self.lake = lake
        self.spec = spec
        self.staging = Staging(lake, spec.target, _get_quality_rules(spec))
        self.target: BatchLog = self.staging.table

    def refresh(self) -> None:
        """Process rows added since the last run, or all rows if silver has been rebuilt."""
        self.staging.refresh(Table(self.lake, "silver", self.spec.source))

    def read(self) -> DataFrame:
        return self.target.read()

    def current(self) -> DataFrame:
        """Return the target's current rows."""
        return scd.open_versions(self.read()) if self.spec.keep_history else self.read()

    def staged(self) -> DataFrame:
        """Return all staged rows, excluding delete events."""
        staged_df = self.staging.table.read()
        return (
            staged_df.filter(~col(scd.DELETED)).drop(scd.DELETED)
            if self.spec.deletes
            else staged_df
        )

    def progress(self) -> list:
        """Return a progress marker that changes whenever rows are staged."""
        return [self.staging.table.folder.name, self.staging.table.last_batch()]


class ChangeFlow(StagedFlow):
    """Stages the rows newly appended to silver and merges them into the target.

    The target always matches a full recompute, even with late, duplicate or out-of-order changes.
    To support this, `<target>_merged` retains tombstones and changes that created no new version.
    The `<target>` view hides those rows and the tie-breaker columns. Rows with a null sequence
    value are quarantined in `<target>_unsequenced`.
    """

    def __init__(self, lake: Lake, spec: FlowSpec):
        super().__init__(lake, spec)
        self.unsequenced = BatchLog(lake, "gold", f"{spec.target}_unsequenced")
        self.target: KeyedTable = KeyedTable(
            lake,
            "gold",
            spec.target,
            spec.changes.keys,
            self._combine,
            hidden=spec.changes.tie_break,
            hidden_if=scd.HIDDEN_ROW_FLAGS,
        )

    def refresh(self) -> None:
        sources = [Table(self.lake, "silver", self.spec.source)]
        changes = sources[0].stream()
        if delete_feed := self.spec.deletes:
            sources.append(Table(self.lake, "silver", delete_feed.table))
            delete_events = sources[1].stream()
            changes = scd.with_deletes(
                changes, delete_events, self.spec.changes, delete_feed.deleted_at
            )
        outputs = [self.target, self.unsequenced, *self.staging.outputs]
        run_batches(changes, resolve_checkpoint(sources, outputs), self.apply)
        if not self.target.exists():
            self.staging.table.declare(changes.schema)
            self.target.declare(self._combine(self.staging.table.read()).schema)
        self.target.refresh_catalog()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, so it is safe to replay or retry after a failure."""
        staged_df = self.staging.append(batch_df, batch_id)
        is_unsequenced = col(self.spec.changes.sequence_by).isNull()
        run_in_parallel(
            self.lake.spark,
            lambda: self._merge(batch_id, staged_df.filter(~is_unsequenced)),
            lambda: self.unsequenced.store_batch(
                batch_id, staged_df.filter(is_unsequenced)
            ),
            lambda: self.staging.record_counts(batch_df, batch_id),
        )

    def _merge(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a batch, first deduplicating large backfills against the target."""
        is_first_batch = self.target.last_batch() is None
        if not (
            is_first_batch
            or fits_broadcast(changes)
            or self.target.has_merged(batch_id)
        ):
            changes = self._without_repeats(changes)
        self.target.merge(batch_id, changes)

    def _without_repeats(self, changes: DataFrame) -> DataFrame:
        """Drop exact duplicates of target rows if the batch is mostly historical data.

        Backfills consist largely of such duplicates, and merging them would only rewrite unchanged
        rows. Rows with an arrival sequence number are never exact duplicates.
        """
        target_df = self.target.files()
        sequence = col(self.spec.changes.sequence_by)
        is_comparable = not any(
            "map<" in dtype or "variant" in dtype for _, dtype in changes.dtypes
        )
        is_schema_compatible = set(changes.dtypes) <= set(target_df.dtypes)
        if scd.ARRIVAL in changes.columns or not (
            is_comparable and is_schema_compatible
        ):
            return changes
        max_sequence_df = broadcast(target_df.agg(F.max(sequence).alias("_latest")))
        historical_count = count_if(sequence <= col("_latest"))
        if (
            not changes.crossJoin(max_sequence_df)
            .agg(2 * historical_count > count("*"))
            .first()[0]
        ):
            return changes
        min_sequence_df = broadcast(changes.agg(F.min(sequence).alias("_earliest")))
        overlap_df = self.target.in_force().join(
            min_sequence_df, sequence >= col("_earliest"), "left_semi"
        )
        return materialize(
            first_per_new_key(changes, overlap_df, changes.columns, []), packed=True
        )

    def _combine(self, changes: DataFrame) -> DataFrame:
        merge_fn = scd.bounded_changes if self.spec.keep_history else scd.newest_changes
        return expect_or_drop(merge_fn(changes, self.spec.changes), self.staging.rules)


def open_flow(lake: Lake, spec: FlowSpec) -> StagedFlow:
    """Create a `ChangeFlow` if `spec.changes` is set, otherwise a `StagedFlow`."""
    return ChangeFlow(lake, spec) if spec.changes else StagedFlow(lake, spec)


def _get_quality_rules(spec: FlowSpec) -> Rules:
    """Return the quality rules, exempting delete events because they have no attributes."""
    if not spec.deletes:
        return spec.rules
    return {name: f"{scd.DELETED} OR ({rule})" for name, rule in spec.rules.items()}
