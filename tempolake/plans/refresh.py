"""Define and orchestrate a refresh of the whole lake."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tempolake.gold.change_flow import FlowSpec, open_flow
from tempolake.gold.reports import Report
from tempolake.gold.tables import GOLD, REPORTS, refresh_report
from tempolake.ingest.bronze import Bronze
from tempolake.ingest.incremental import Ingestion, IngestRun, IngestSpec
from tempolake.ingest.tables import INGEST_SPECS
from tempolake.lake import Lake, Table
from tempolake.model import STAR
from tempolake.operators.stacking import union_with_label
from tempolake.parallel import parallel_map, run_in_parallel
from tempolake.plans.run_log import (
    SKIPPED,
    Alert,
    RunLog,
    StepResult,
    run_layers,
    log_alert,
)
from tempolake.silver.stream import SilverSpec, SilverStream
from tempolake.silver.tables import SILVER
from tempolake.sources.changes import ChangeSource

SourceOpener = Callable[[IngestSpec], ChangeSource]


@dataclass(frozen=True)
class FeedPlan:
    """Ingestion and silver specs for one source table."""

    ingest: IngestSpec
    silver: SilverSpec


@dataclass(frozen=True)
class TablePlan(FeedPlan):
    """Specs for all layers of one table, plus an optional `notices` feed applied in gold."""

    gold: FlowSpec
    notices: FeedPlan | None = None


@dataclass(frozen=True)
class LakePlan:
    """The tables of a lake, and the reports that are built on them.

    count_once: build reports from the gold targets instead of staging, so that corrected plays
        and users with multiple versions aren't double counted, and deleted records are excluded.
    check_reports: publish a rebuilt report only if it passes validation against those inputs.
    """

    tables: Sequence[TablePlan]
    reports: Sequence[Report] = ()
    count_once: bool = False
    check_reports: bool = False

    def __post_init__(self) -> None:
        targets = [flow.target for flow in self.flows]
        if len(set(targets)) < len(targets):
            raise ValueError(f"two tables share a target among {targets}")
        for report in self.reports:
            if missing := set(report.inputs) - set(targets):
                raise ValueError(
                    f"report {report.name} needs the targets {sorted(missing)}"
                )

    def table(self, name: str) -> TablePlan:
        """Return the plan for the named source table."""
        plans_by_name = {table.ingest.table: table for table in self.tables}
        if name not in plans_by_name:
            raise LookupError(f"no table {name} among {', '.join(plans_by_name)}")
        return plans_by_name[name]

    def backfilling(self, from_dates: Mapping[str, str]) -> LakePlan:
        """Return a plan that re-ingests each named table from a date, ignoring its watermark."""
        tables = {table.ingest.table: table for table in self.tables}
        for name, from_date in from_dates.items():
            table = self.table(name)
            tables[name] = replace(
                table, ingest=replace(table.ingest, from_date=from_date)
            )
        return replace(self, tables=tuple(tables.values()))

    @property
    def feeds(self) -> list[FeedPlan]:
        return [feed for table in self.tables for feed in _get_feed_plans(table)]

    @property
    def silver(self) -> list[SilverSpec]:
        return [feed.silver for feed in self.feeds]

    @property
    def flows(self) -> list[FlowSpec]:
        return [table.gold for table in self.tables]


PLANS = {
    table: TablePlan(INGEST_SPECS[table], SILVER[table], GOLD[table]) for table in STAR
}
STAR_PLAN = LakePlan(tuple(PLANS.values()), REPORTS, check_reports=True)


def refresh_lake(
    lake: Lake,
    open_source: SourceOpener,
    plan: LakePlan = STAR_PLAN,
    from_dates: Mapping[str, str] | None = None,
    alert: Callable[[Alert], None] = log_alert,
) -> list[IngestRun]:
    """Incrementally load all tables through to gold in parallel, then rebuild the reports.

    `from_dates` names tables to backfill. One table's failure doesn't stop the others, but the
    reports are rebuilt only if every table succeeds. The outcome is written to the run log and
    passed to `alert`, and any failures are then raised as an `ExceptionGroup`. Every layer resumes
    from its own stored state, so a failed refresh can simply be rerun.
    """
    plan, spark = plan.backfilling(from_dates or {}), lake.spark
    table_results = parallel_map(
        spark, partial(_refresh_table, lake, open_source), plan.tables
    )
    steps, row_counts = [
        step for _, table_steps in table_results for step in table_steps
    ], {}
    tables_succeeded = not any(step.failure for step in steps)

    def rebuild_report(report: Report) -> list[StepResult]:
        if not tables_succeeded:
            return [StepResult(report.name, "report", SKIPPED)]
        job = partial(
            refresh_report,
            lake,
            plan.flows,
            report,
            plan.count_once,
            plan.check_reports,
        )
        return run_layers(report.name, {"report": job})

    def collect_row_counts() -> list[StepResult]:
        count_steps = run_layers(
            lake.name,
            {"counts": lambda: row_counts.update(_count_stored_rows(lake, plan))},
        )
        return [step for step in count_steps if step.failure]

    for job_steps in run_in_parallel(
        spark,
        collect_row_counts,
        *(partial(rebuild_report, report) for report in plan.reports),
    ):
        steps += job_steps
    outcome = RunLog(lake).record(steps, row_counts)
    alert(outcome)
    if failures := [step.failure for step in steps if step.failure]:
        raise ExceptionGroup(outcome.message, failures)
    return [run for runs, _ in table_results for run in runs]


def read_table(lake: Lake, plan: LakePlan, name: str) -> DataFrame:
    """Read a table by its qualified name, such as `silver.dim_user` or `gold.factstream`."""
    layer, _, table = name.partition(".")
    for flow in plan.flows:
        if (layer, table) == ("gold", flow.target):
            return open_flow(lake, flow).read()
    return Table(lake, layer, table).read()


def _get_feed_plans(table: TablePlan) -> list[FeedPlan]:
    return [table, table.notices] if table.notices else [table]


def _refresh_table(
    lake: Lake, open_source: SourceOpener, table: TablePlan
) -> tuple[list[IngestRun], list[StepResult]]:
    feeds, runs = _get_feed_plans(table), []

    def ingest_to_bronze() -> None:
        runs.extend(
            Ingestion(lake, feed.ingest).run(open_source(feed.ingest)) for feed in feeds
        )

    def refresh_silver() -> None:
        for feed, run in zip(feeds, runs, strict=True):
            declared_schema = feed.silver.declared or run.columns
            SilverStream(lake, replace(feed.silver, declared=declared_schema)).refresh()

    layer_jobs = {
        "bronze": ingest_to_bronze,
        "silver": refresh_silver,
        "gold": open_flow(lake, table.gold).refresh,
    }
    return runs, run_layers(table.ingest.table, layer_jobs)


def _count_stored_rows(lake: Lake, plan: LakePlan) -> dict[tuple[str, str], int]:
    """Count rows per table and layer in one job that reads little more than Parquet footers."""
    count_dfs, keys_by_label = {}, {}
    for table in plan.tables:
        name = table.ingest.table
        silver = Table(lake, "silver", table.silver.table)
        layer_tables = {"bronze": Bronze(lake, name), "silver": silver}
        for layer, layer_table in (
            layer_tables | {"gold": open_flow(lake, table.gold).target}
        ).items():
            keys_by_label[f"{layer}.{name}"] = name, layer
            if layer_table.exists():
                count_dfs[f"{layer}.{name}"] = layer_table.tally()
    counts = (
        dict(
            union_with_label(count_dfs, "place").groupBy("place").sum("rows").collect()
        )
        if count_dfs
        else {}
    )
    return {key: counts.get(label, 0) for label, key in keys_by_label.items()}
