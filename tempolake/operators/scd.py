"""Slowly changing dimensions (SCD) from a change log: current rows (Type 1) and history (Type 2).

Results are unaffected by the order of the changes or by duplicates. A log may contain tombstones,
which are rows whose `_deleted` column is true. Rows with a null sequence value cannot be ordered
and are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    to_json,
    when,
)

from tempolake.operators.joins import lookup
from tempolake.operators.ranking import first_per_key

START_AT = "__START_AT"
END_AT = "__END_AT"
DELETED = "_deleted"
ABSORBED = "_absorbed"
# Flag columns that, when true, hide a merged change from the output table.
HIDDEN_ROW_FLAGS = (DELETED, ABSORBED)
ENDED_BY_DELETE = "ended_by_delete"
# Batch number for sources that don't provide one. A batch may hold conflicting rows for a key.
ARRIVAL = "_arrival"


@dataclass(frozen=True)
class ChangeSpec:
    """Configuration for applying a change log.

    keys: the columns that identify an entity. Null keys compare as equal.
    sequence_by: the column that orders an entity's changes.
    tie_break: among changes with the same sequence value, the highest in these columns is kept.
        If this is empty or only `_arrival`, all remaining columns are used to break ties.
    untracked: columns that are updated in place in a Type 2 table. When this is None, every change
        creates a new version, even if no values changed.
    """

    keys: tuple[str, ...]
    sequence_by: str
    tie_break: tuple[str, ...] = ()
    untracked: tuple[str, ...] | None = None


def with_deletes(
    changes: DataFrame, deletes: DataFrame, spec: ChangeSpec, deleted_at: str
) -> DataFrame:
    """Union the changes with tombstones for `deletes`, sequenced by their `deleted_at` column."""
    tombstones = deletes.select(
        *spec.keys, col(deleted_at).alias(spec.sequence_by), lit(True).alias(DELETED)
    )
    return changes.withColumn(DELETED, lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )


def current_rows(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest row for each key (SCD Type 1), unless a delete is at least as recent."""
    return _filter_visible_rows(newest_changes(changes, spec))


def history(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return every version of each key (SCD Type 2), valid over [`__START_AT`, `__END_AT`).

    The current version has a null end. A delete closes the preceding version and sets its
    `ended_by_delete` flag.
    """
    return _filter_visible_rows(bounded_changes(changes, spec))


def newest_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return `current_rows` with the tombstones of deleted keys retained for later merges."""
    latest_first = [desc(spec.sequence_by), *_tiebreak_order(changes, spec)]
    return first_per_key(_prepare_changes(changes, spec), spec.keys, latest_first)


def bounded_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return `history` with tombstones and `_absorbed` rows retained for later merges.

    Both are needed when a late-arriving change is adjacent to them in the sequence.
    """
    window = _version_window(spec)
    validity_cols = {
        START_AT: col(spec.sequence_by),
        END_AT: lead(spec.sequence_by).over(window),
    }
    if DELETED in changes.columns:
        validity_cols[ENDED_BY_DELETE] = lead(DELETED, default=False).over(window)
    history_df = versions(changes, spec).withColumns(validity_cols)
    if spec.untracked is None:
        return history_df
    excluded = {*spec.keys, spec.sequence_by, *spec.tie_break, *spec.untracked}
    return _mark_absorbed_versions(
        history_df, struct(*_comparable_columns(changes, excluded)), window
    )


def versions(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Deduplicate changes to one row per key and sequence value."""
    version_keys = [*spec.keys, spec.sequence_by]
    order_by = _tiebreak_order(changes, spec) or version_keys
    return first_per_key(_prepare_changes(changes, spec), version_keys, order_by)


def with_previous_version(
    changes: DataFrame, spec: ChangeSpec, columns: Sequence[str]
) -> DataFrame:
    """Add the preceding version as the struct column `previous`, dropping each key's first row."""
    previous = lag(struct(*columns)).over(_version_window(spec))
    return (
        versions(changes, spec)
        .withColumn("previous", previous)
        .dropna(subset="previous")
    )


def column_changes(
    changes: DataFrame, spec: ChangeSpec, columns: Sequence[str]
) -> DataFrame:
    """Build an audit trail with one row per column that changed between consecutive versions."""
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("previous")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in columns
    ]
    changed_at = col(spec.sequence_by).alias("changed_at")
    return (
        with_previous_version(changes, spec, columns)
        .select(*spec.keys, changed_at, inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def closed_versions(history_df: DataFrame) -> DataFrame:
    """Return the superseded rows of a history table."""
    return history_df.filter(col(END_AT).isNotNull())


def open_versions(history_df: DataFrame) -> DataFrame:
    """Return the current rows of a history table."""
    return history_df.filter(col(END_AT).isNull())


def key_history(history_df: DataFrame, key: str, values: Sequence[Any]) -> DataFrame:
    """Return all versions of the given keys."""
    return history_df.filter(col(key).isin(list(values)))


def valid_at(as_of: Column) -> Column:
    """Return a predicate for whether a history row is the version valid at `as_of`."""
    return (col(START_AT) <= as_of) & (col(END_AT).isNull() | (as_of < col(END_AT)))


def snapshots(history_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return a point-in-time snapshot for each date, identified by the `as_of` column."""
    sequence_type = history_df.schema[START_AT].dataType
    literals = [lit(as_of.isoformat()).cast(sequence_type) for as_of in as_of_dates]
    exploded_df = history_df.select(explode(array(*literals)).alias("as_of"), "*")
    return exploded_df.filter(valid_at(col("as_of"))).drop(START_AT, END_AT)


def join_as_of(
    events: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the version of its key that was valid at the event's `time_col`."""
    return lookup(events, history_df, key, how, valid_at(col(time_col)), origin).drop(
        START_AT, END_AT
    )


def _prepare_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    valid_df = changes.filter(col(spec.sequence_by).isNotNull())
    return valid_df.fillna({DELETED: False}) if DELETED in changes.columns else valid_df


def _version_window(spec: ChangeSpec) -> WindowSpec:
    """Return a window ordering each key's versions. Deduplication leaves one per key and batch."""
    return Window.partitionBy(*spec.keys).orderBy(spec.sequence_by)


def _tiebreak_order(changes: DataFrame, spec: ChangeSpec) -> list[Column]:
    """Return the sort order for changes with the same key and sequence value, deletes first."""
    delete_cols = [col(DELETED)] if DELETED in changes.columns else []
    tiebreakers = [col(name) for name in spec.tie_break]
    if not set(spec.tie_break) - {ARRIVAL}:
        tiebreakers += _comparable_columns(
            changes, {*spec.keys, spec.sequence_by, DELETED, ARRIVAL}
        )
    return [column.desc() for column in delete_cols + tiebreakers]


def _comparable_columns(df: DataFrame, excluded: set[str]) -> list[Column]:
    """Return the non-excluded columns, serializing maps to JSON since Spark cannot compare them."""
    return [
        to_json(struct(name)) if "map<" in data_type else col(name)
        for name, data_type in df.dtypes
        if name not in excluded
    ]


def _mark_absorbed_versions(
    history_df: DataFrame, tracked: Column, window: WindowSpec
) -> DataFrame:
    """Flag all but the last of consecutive versions with equal `tracked` values as `_absorbed`.

    The last version of each run takes the start time of the first.
    """
    run_flags = {
        "_opens": ~tracked.eqNullSafe(lag(tracked).over(window)),
        ABSORBED: tracked.eqNullSafe(lead(tracked).over(window)),
    }
    run_start = F.max(when(col("_opens"), col(START_AT))).over(window)
    return (
        history_df.withColumns(run_flags).withColumn(START_AT, run_start).drop("_opens")
    )


def _filter_visible_rows(df: DataFrame) -> DataFrame:
    for flag in set(HIDDEN_ROW_FLAGS) & set(df.columns):
        df = df.filter(~col(flag)).drop(flag)
    return df
