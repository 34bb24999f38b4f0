"""Materialized gold reports that are overwritten when their inputs change."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from tempolake.lake import Draft, Lake, Table
from tempolake.lake.journal import Journal

PUBLISHED = "published"
EMPTY = "empty"
MISMATCH = "mismatch"

_CHECK_RESULTS_SCHEMA = "refresh_no INT, expected BIGINT, candidate_rows BIGINT, measured BIGINT, verdict STRING"


class ReportValidationError(RuntimeError):
    """Raised when a rebuilt report fails validation. The previous version remains published."""


@dataclass(frozen=True)
class ReconciliationCheck:
    """A control total that must match between a report and its inputs.

    measure: a SQL aggregate expression over the report's rows.
    expected: returns the input rows whose count must equal `measure`, without using report logic.
    """

    measure: str
    expected: Callable[..., DataFrame]


@dataclass(frozen=True)
class Report:
    """A query result materialized as a gold table.

    inputs: the names of the gold tables passed to `compute`.
    served_by: the sort columns used for dashboards.
    check: the reconciliation check that `publish` runs on a rebuilt report.
    """

    name: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    served_by: tuple[str, ...] = ()
    check: ReconciliationCheck | None = None

    def refresh(self, lake: Lake, tables: Mapping[str, DataFrame]) -> None:
        """Recompute the report from its inputs in `tables` and overwrite the stored result."""
        self._table(lake).replace(self.compute(*(tables[name] for name in self.inputs)))

    def publish(self, lake: Lake, tables: Mapping[str, DataFrame]) -> None:
        """Refresh the report using write-audit-publish, replacing it only if the check passes.

        Every check result is logged with its metrics. Failures then raise `ReportValidationError`.
        """
        if self.check is None:
            raise ValueError(f"report {self.name} has no check to be published by")
        inputs = [tables[name] for name in self.inputs]
        table = self._table(lake)
        candidate_df = self.compute(*inputs)
        expected = self.check.expected(*inputs).count()
        with Draft(table.home) as draft:
            draft.write_rows(candidate_df)
            measure = coalesce(expr(self.check.measure), lit(0))
            row_count, actual = (
                draft.read_rows(candidate_df.schema).agg(count("*"), measure).first()
            )
            status = (
                PUBLISHED if actual == expected else MISMATCH if row_count else EMPTY
            )
            if status == PUBLISHED:
                table.switch_to(draft, candidate_df.schema, ())
        metrics = {
            "expected": expected,
            "candidate_rows": row_count,
            "measured": actual,
        }
        self._verdicts(lake).append(metrics | {"verdict": status})
        if status != PUBLISHED:
            raise ReportValidationError(
                f"{self.name}: {self.check.measure} is {actual}, not {expected}"
            )

    def verdicts(self, lake: Lake) -> DataFrame:
        """Return the check result of each `publish` call, numbered by `refresh_no` from 1."""
        return self._verdicts(lake).read(_CHECK_RESULTS_SCHEMA)

    def is_built_from(self, lake: Lake, input_state: Mapping[str, Any]) -> bool:
        """Return whether the published report was built from the given input state."""
        return (self._table(lake).folder / "built_from.json").read_json() == input_state

    def note_built_from(self, lake: Lake, input_state: Mapping[str, Any]) -> None:
        (self._table(lake).folder / "built_from.json").replace_json(dict(input_state))

    def read(self, lake: Lake) -> DataFrame:
        """Return the stored rows in no particular order."""
        return self._table(lake).read()

    def serve(self, lake: Lake) -> DataFrame:
        """Return the stored rows for dashboards, sorted by `served_by` if set."""
        return (
            self.read(lake).orderBy(*self.served_by)
            if self.served_by
            else self.read(lake)
        )

    def _table(self, lake: Lake) -> Table:
        return Table(lake, "gold", self.name)

    def _verdicts(self, lake: Lake) -> Journal:
        return Journal(lake, f"{self.name}_verdicts", "refresh_no")


def overwrite_gold_table(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the named gold table with `df` and read it back."""
    table = Table(lake, "gold", name)
    table.replace(df)
    return table.read()
