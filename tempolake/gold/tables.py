"""Gold layer: four SCD Type 2 dimensions, an upserted fact table and four KPI tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tempolake.functions.calendar import year_and_week
from tempolake.gold import kpis
from tempolake.gold.change_flow import ChangeFlow, FlowSpec, open_flow
from tempolake.gold.reports import ReconciliationCheck, Report
from tempolake.lake import Lake
from tempolake.model import ARTISTS, DATES, PLAYS, TRACKS, USERS, StarTable
from tempolake.operators.joins import lookup
from tempolake.parallel import parallel_map

FACT, USER_DIMENSION = "factstream", "dimuser"


def _build_dimension_spec(
    table: StarTable, target: str, require_key: bool = False
) -> FlowSpec:
    rules = {"id_present": f"{table.key} IS NOT NULL"} if require_key else {}
    return FlowSpec(table.name, target, table.changes, keep_history=True, rules=rules)


GOLD = {
    USERS: _build_dimension_spec(USERS, USER_DIMENSION, require_key=True),
    ARTISTS: _build_dimension_spec(ARTISTS, "dimartist", require_key=True),
    TRACKS: _build_dimension_spec(TRACKS, "dimtrack"),
    DATES: _build_dimension_spec(DATES, "dimdate"),
    PLAYS: FlowSpec(PLAYS.name, FACT, PLAYS.changes, keep_history=False),
}
FLOWS = tuple(GOLD.values())


def _filter_known_user_plays(plays: DataFrame, users: DataFrame) -> DataFrame:
    return lookup(plays.select("user_id"), users.select("user_id"), "user_id")


def _get_countries_with_plays(plays: DataFrame, users: DataFrame) -> DataFrame:
    return (
        users.join(plays.select("user_id").distinct(), "user_id")
        .select("country")
        .distinct()
    )


def _get_recent_weeks(plays: DataFrame) -> DataFrame:
    recent_plays = kpis.filter_trailing_days(plays, "stream_timestamp", kpis.CHART_DAYS)
    return recent_plays.select(year_and_week("stream_timestamp")).distinct()


WEEKLY_KPIS = Report(
    "user_weekly_kpis",
    kpis.weekly_kpis,
    inputs=(FACT, USER_DIMENSION),
    served_by=("week", "subscription_type"),
    check=ReconciliationCheck("sum(total_streams)", _filter_known_user_plays),
)
COUNTRY_CHARTS = Report(
    "top_tracks_per_country",
    kpis.top_tracks_by_country,
    inputs=(FACT, USER_DIMENSION),
    served_by=("country", "rank"),
    check=ReconciliationCheck("count_if(rank = 1)", _get_countries_with_plays),
)
WEEKLY_CHARTS = Report(
    "most_streamed_tracks_per_week",
    kpis.top_tracks_by_week,
    inputs=(FACT,),
    check=ReconciliationCheck("count_if(rank = 1)", _get_recent_weeks),
)
DEVICE_LISTENING = Report(
    "avg_listen_duration_per_device",
    kpis.mean_listen_by_device,
    inputs=(FACT,),
    served_by=("device_type",),
    check=ReconciliationCheck(
        "count(*)", lambda plays: plays.select("device_type").distinct()
    ),
)
REPORTS = (WEEKLY_KPIS, COUNTRY_CHARTS, WEEKLY_CHARTS, DEVICE_LISTENING)


def refresh_gold(
    lake: Lake,
    flows: Sequence[FlowSpec] = FLOWS,
    reports: Sequence[Report] = REPORTS,
    count_once: bool = False,
    checked: bool = False,
    force: bool = False,
) -> None:
    """Apply new silver rows to the flows in parallel, then refresh the reports."""
    parallel_map(lake.spark, lambda spec: open_flow(lake, spec).refresh(), flows)
    options = {"count_once": count_once, "checked": checked, "force": force}
    parallel_map(lake.spark, partial(refresh_report, lake, flows, **options), reports)


def refresh_report(
    lake: Lake,
    flows: Sequence[FlowSpec],
    report: Report,
    count_once: bool = False,
    checked: bool = False,
    force: bool = False,
) -> None:
    """Rebuild a report if rows have been staged since its last build, or if `force` is set.

    By default, reads the flows' staging tables, so duplicate plays are counted. With `count_once`,
    reads the current rows of the target tables instead. With `checked`, publishes the result only
    if it passes the report's reconciliation check.
    """
    sources = {
        spec.target: open_flow(lake, spec)
        for spec in flows
        if spec.target in report.inputs
    }
    progress = {name: flow.progress() for name, flow in sources.items()}
    state = {"count_once": count_once, "inputs": progress}
    if report.is_built_from(lake, state) and not force:
        return
    inputs = {
        n: flow.current() if count_once else flow.staged()
        for n, flow in sources.items()
    }
    (report.publish if checked else report.refresh)(lake, inputs)
    report.note_built_from(lake, state)


def read_gold_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return the staging, target and KPI tables, keyed by name."""
    tables = {}
    for spec in FLOWS:
        flow = ChangeFlow(lake, spec)
        tables[f"{spec.target}_staging"] = flow.staging.table.read()
        tables[spec.target] = flow.read()
    return tables | {report.name: report.read(lake) for report in REPORTS}
