"""Read-only queries over the dimension histories stored in a lake."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, lit, max_by, struct, when

from tempolake.gold.change_flow import ChangeFlow, FlowSpec
from tempolake.lake import Lake
from tempolake.operators import scd
from tempolake.operators.scd import END_AT, ENDED_BY_DELETE, START_AT


class HistoryReader:
    """Reads a gold SCD type 2 table. Source, silver and staging tables are not read or required."""

    def __init__(self, lake: Lake, spec: FlowSpec):
        if not spec.keep_history:
            raise ValueError(f"{spec.target} keeps no history")
        self.changes = spec.changes
        self.versions = ChangeFlow(lake, spec).read()

    def closed(self) -> DataFrame:
        """Return the superseded versions."""
        return scd.closed_versions(self.versions)

    def of_keys(self, values: Sequence[Any]) -> DataFrame:
        """Return all versions whose first key column is in `values`, cast to that column's type."""
        key_field = self.versions.schema[self.changes.keys[0]]
        key_literals = [lit(value).cast(key_field.dataType) for value in values]
        return scd.key_history(self.versions, key_field.name, key_literals)

    def as_of(self, timestamp: date) -> DataFrame:
        """Return the versions that were valid at `timestamp`."""
        return scd.snapshots(self.versions, [timestamp]).drop("as_of")

    def compare(self, start_time: date, end_time: date) -> DataFrame:
        """Return one row per key with a new version in the interval (`start_time`, `end_time`].

        Each row has the start of the key's latest version as of each bound, the end of the newer
        version, the number of `versions_closed` in the interval, and the sorted `changed_columns`.
        If there is no old version, `old_start` and `changed_columns` are null.
        """
        valid_from = col(START_AT)
        valid_to = col(END_AT)
        dtype = self.versions.schema[START_AT].dataType
        since, until = (
            lit(timestamp.isoformat()).cast(dtype)
            for timestamp in (start_time, end_time)
        )
        excluded_columns = {
            *self.changes.keys,
            self.changes.sequence_by,
            START_AT,
            END_AT,
            ENDED_BY_DELETE,
        }
        attributes = sorted(set(self.versions.columns) - excluded_columns)
        version = struct(START_AT, END_AT, *attributes)
        old = col("old")
        new = col("new")
        changed_columns = [
            when(~old[name].eqNullSafe(new[name]), name) for name in attributes
        ]
        return (
            self.versions.filter(valid_from <= until)
            .groupBy(*self.changes.keys)
            .agg(
                max_by(version, when(valid_from <= since, valid_from)).alias("old"),
                max_by(version, valid_from).alias("new"),
                count_if((valid_to > since) & (valid_to <= until)).alias(
                    "versions_closed"
                ),
            )
            .filter(new[START_AT] > since)
            .select(
                *self.changes.keys,
                old[START_AT].alias("old_start"),
                new[START_AT].alias("new_start"),
                new[END_AT].alias("new_end"),
                "versions_closed",
                when(old.isNotNull(), concat_ws(",", *changed_columns)).alias(
                    "changed_columns"
                ),
            )
        )
