"""Run history and alerts for lake refreshes."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tempolake.errors import extract_root_cause
from tempolake.lake import Lake
from tempolake.lake.journal import Journal

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"

_LOG_ENTRY_SCHEMA = """run_no INT, finished_at TIMESTAMP,
    alert STRUCT<job: STRING, run_id: STRING, status: STRING, message: STRING>,
    steps ARRAY<STRUCT<
        table_name: STRING, layer: STRING, status: STRING, rows_total: BIGINT, error: STRING>>"""

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """The result of refreshing one layer of one table."""

    table_name: str
    layer: str
    status: str
    failure: Exception | None = None


@dataclass(frozen=True)
class Alert:
    """The notification sent once at the end of each run, on success or failure."""

    job: str
    run_id: str
    status: str
    message: str

    def __str__(self) -> str:
        return self.message


def log_alert(alert: Alert) -> None:
    """Log an alert at INFO on success and ERROR otherwise. This is the default alert handler."""
    logger.log(
        logging.INFO if alert.status == SUCCEEDED else logging.ERROR, "%s", alert
    )


def run_layers(
    table_name: str, layer_jobs: Mapping[str, Callable[[], object]]
) -> list[StepResult]:
    """Run a table's layer jobs in order without retries, skipping the rest after a failure."""
    steps = []
    for layer, job in layer_jobs.items():
        if steps and steps[-1].status != SUCCEEDED:
            steps.append(StepResult(table_name, layer, SKIPPED))
            continue
        try:
            job()
        except Exception as exc:
            steps.append(StepResult(table_name, layer, FAILED, exc))
        else:
            steps.append(StepResult(table_name, layer, SUCCEEDED))
    return steps


class RunLog:
    """A lake's refresh history in `ops/refresh_runs`. Each entry holds a run's steps and alert."""

    def __init__(self, lake: Lake):
        self.job = f"refresh {lake.name}"
        self._journal = Journal(lake, "refresh_runs", "run_no")

    def record(
        self, steps: Sequence[StepResult], row_counts: Mapping[tuple[str, str], int]
    ) -> Alert:
        """Record a finished run with total row counts per table and layer, and return its alert."""
        run_id = f"run-{self._journal.next_number()}"
        failed_steps = [
            f"{step.table_name} in {step.layer}"
            for step in steps
            if step.status == FAILED
        ]
        status = FAILED if failed_steps else SUCCEEDED
        message = f"{self.job}, {run_id}: {status}" + "".join(
            f"; {label}" for label in failed_steps
        )
        alert = Alert(self.job, run_id, status, message)
        step_records = [
            {
                "table_name": step.table_name,
                "layer": step.layer,
                "status": step.status,
                "rows_total": row_counts.get((step.table_name, step.layer)),
                "error": step.failure and extract_root_cause(step.failure),
            }
            for step in steps
        ]
        now = datetime.now(UTC).isoformat()
        self._journal.append(
            {"finished_at": now, "alert": asdict(alert), "steps": step_records}
        )
        return alert

    def steps(self) -> DataFrame:
        """Return the step results, one row per run, table and layer."""
        runs_df = self._journal.read(_LOG_ENTRY_SCHEMA).withColumn(
            "run_status", col("alert.status")
        )
        return runs_df.select("run_no", "run_status", inline("steps")).select(
            "run_no",
            "table_name",
            "layer",
            "status",
            "rows_total",
            "run_status",
            "error",
        )

    def alerts(self) -> DataFrame:
        """Return the alerts, one row per run."""
        return self._journal.read(_LOG_ENTRY_SCHEMA).select(
            "run_no", "finished_at", "alert.*"
        )
