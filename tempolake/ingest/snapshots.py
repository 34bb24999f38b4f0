"""Snapshot-based CDC for sources with no reliable change column and no delete events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tempolake.lake import BatchLog, KeyedTable, Lake
from tempolake.lake.erased_keys import drop_erased_rows
from tempolake.model import LOAD
from tempolake.operators import scd
from tempolake.operators.differences import DELETE, OPERATION, diff_snapshots


class SnapshotCapture:
    """Captures changes by diffing each full snapshot of a table against the previous state.

    Inserts, updates and deletes are appended to `silver.<name>_changes` and merged into the state
    table, so each run writes only the changed rows rather than the full snapshot.
    """

    def __init__(self, lake: Lake, name: str, keys: Sequence[str]):
        self.lake = lake
        self.keys = tuple(keys)
        self.changes = BatchLog(lake, "silver", f"{name}_changes")
        self._state = KeyedTable(lake, "silver", f"{name}_state", keys, self._latest)

    def capture(self, snapshot: DataFrame, load_no: int | None = None) -> DataFrame:
        """Write and return a snapshot's changes. `load_no` defaults to the next load number.

        Load numbers must not decrease, and retrying the last load is idempotent. If a run fails
        after writing its changes, the next run completes the merge.
        """
        last_load_no = self.changes.last_batch()
        load_no = (last_load_no or 0) + 1 if load_no is None else load_no
        if last_load_no is not None:
            if load_no < last_load_no:
                raise ValueError(
                    f"snapshot {load_no} comes after snapshot {last_load_no}"
                )
            self._state.merge(last_load_no, self.changes.batch(last_load_no))
        snapshot = drop_erased_rows(self.lake, snapshot)
        diff_df = diff_snapshots(self._previous(snapshot), snapshot, self.keys)
        batch_df = self.changes.append_batch(
            load_no, diff_df.select(lit(load_no).alias(LOAD), "*")
        )
        self._state.merge(load_no, batch_df)
        return batch_df

    def _previous(self, snapshot: DataFrame) -> DataFrame:
        if not self._state.exists():
            return snapshot.limit(0)
        return self._state.read().filter(col(OPERATION) != DELETE).drop(LOAD, OPERATION)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return scd.current_rows(
            changes, scd.ChangeSpec(self.keys, LOAD, tie_break=(OPERATION,))
        )
