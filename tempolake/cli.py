"""Command-line interface. See `python -m tempolake --help`."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tempolake.catalog import discover_queries
from tempolake.gold.change_flow import open_flow
from tempolake.gold.stored_history import HistoryReader
from tempolake.gold.tables import REPORTS, refresh_gold
from tempolake.ingest.incremental import IngestRun, IngestSpec, ingest_tables
from tempolake.ingest.snapshots import SnapshotCapture
from tempolake.lake import Lake
from tempolake.maintenance.compaction import compact_flow
from tempolake.maintenance.lake_erasure import erase_from_lake
from tempolake.operators.joins import star_join
from tempolake.plans.config import join_steps_from_json, plan_from_json
from tempolake.plans.reconcile import count_rows_by_layer, find_keys_missing_from_gold
from tempolake.plans.refresh import (
    STAR_PLAN,
    LakePlan,
    SourceOpener,
    read_table,
    refresh_lake,
)
from tempolake.plans.run_log import RunLog
from tempolake.session import build_session
from tempolake.silver.repair import repair_silver
from tempolake.silver.stream import refresh_silver
from tempolake.sources.changes import FrameSource
from tempolake.sources.jdbc import Connection, JdbcSource
from tempolake.streaming.monitor import FreshnessMonitor
from tempolake.streaming.tables import LIVE_TABLES

# Read database credentials from the environment to keep them out of process lists and logs.
CREDENTIAL_VARIABLES = {
    "user": "TEMPOLAKE_JDBC_USER",
    "password": "TEMPOLAKE_JDBC_PASSWORD",
}

_REPORTS = {report.name: report for report in REPORTS}
_DATA_HELP = "a folder with one <table>.parquet per table"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _refresh(options: Namespace) -> None:
    """Load new source rows through all layers and rebuild the reports."""
    lake = _open_lake(options)
    source_opener = _build_source_opener(options)
    backfill_dates = dict(options.backfill)
    _print_runs(
        refresh_lake(
            lake, source_opener, _load_plan(options), backfill_dates, alert=print
        )
    )


def _runs(options: Namespace) -> None:
    """Show the refresh run log for each table and layer, most recent first."""
    run_log = RunLog(_open_lake(options))
    entries = run_log.alerts() if options.alerts else run_log.steps()
    _write_or_show(entries.orderBy("run_no", ascending=False), options)


def _ingest(options: Namespace) -> None:
    """Ingest new source rows into bronze, or backfill from a given date."""
    plan = _load_plan(options)
    tables = [plan.table(options.table)] if options.table else plan.feeds
    specs = [table.ingest for table in tables]
    if options.from_date:
        specs = [replace(spec, from_date=options.from_date) for spec in specs]
    _print_runs(
        ingest_tables(_open_lake(options), specs, _build_source_opener(options))
    )


def _capture(options: Namespace) -> None:
    """Diff a full table snapshot against the previous one, then store and show the changes."""
    capture = SnapshotCapture(_open_lake(options), options.table, options.keys)
    _write_or_show(
        capture.capture(_get_or_create_session().read.parquet(options.snapshot)),
        options,
    )


def _silver(options: Namespace) -> None:
    """Stream new bronze files into silver."""
    for table, row_count in refresh_silver(
        _open_lake(options), _load_plan(options).silver
    ).items():
        print(f"{table}: {row_count} rows appended")


def _gold(options: Namespace) -> None:
    """Merge new silver rows into gold and rebuild the reports."""
    lake = _open_lake(options)
    plan = _load_plan(options)
    flags = plan.count_once, plan.check_reports, options.force
    refresh_gold(lake, plan.flows, plan.reports, *flags)


def _live(options: Namespace) -> None:
    """Refresh a live table from silver."""
    LIVE_TABLES[options.table](_open_lake(options)).refresh()


def _serve(options: Namespace) -> None:
    """Show a stored report."""
    _write_or_show(_REPORTS[options.report].serve(_open_lake(options)), options)


def _history(options: Namespace) -> None:
    """Query a dimension's version history."""
    history = HistoryReader(
        _open_lake(options), _load_plan(options).table(options.table).gold
    )
    if options.keys:
        _write_or_show(history.of_keys(options.keys), options)
    elif options.at:
        _write_or_show(history.as_of(options.at), options)
    elif options.between:
        _write_or_show(history.compare(*options.between), options)
    else:
        _write_or_show(history.closed(), options)


def _join(options: Namespace) -> None:
    """Join stored tables according to a JSON spec."""
    lake = _open_lake(options)
    plan = _load_plan(options)
    spec = Path(options.spec).read_text("utf-8")
    _write_or_show(
        star_join(
            join_steps_from_json(spec, lambda name: read_table(lake, plan, name))
        ),
        options,
    )


def _reconcile(options: Namespace) -> None:
    """Count a table's rows in every layer and list keys whose latest row is missing from gold."""
    lake = _open_lake(options)
    table = _load_plan(options).table(options.table)
    source = _build_source_opener(options)(table.ingest).everything(
        table.ingest.change_column
    )
    count_rows_by_layer(lake, table, source).show()
    _write_or_show(find_keys_missing_from_gold(lake, table, source), options)


def _repair(options: Namespace) -> None:
    """Rebuild silver tables that have another table's schema."""
    _write_or_show(
        repair_silver(_open_lake(options), _load_plan(options).silver), options
    )


def _compact(options: Namespace) -> None:
    """Compact a table's staged and merged rows into fewer files, organized by date."""
    table = _load_plan(options).table(options.table)
    compact_flow(
        open_flow(_open_lake(options), table.gold),
        options.by or table.ingest.change_column,
    )


def _erase(options: Namespace) -> None:
    """Erase ids from every layer and exclude them from future loads."""
    ids = _get_or_create_session().read.parquet(options.ids)
    erased_counts = erase_from_lake(
        _open_lake(options), _load_plan(options), options.key, ids
    )
    for table, row_count in sorted((+erased_counts).items()):
        print(f"{table}: {row_count} rows erased")


def _monitor(options: Namespace) -> None:
    """Run the silver streams continuously and log their freshness."""
    specs = _load_plan(options).silver
    with FreshnessMonitor(
        _open_lake(options), specs, options.every, alert=print
    ) as monitor:
        monitor.watch()


def _query(options: Namespace) -> None:
    """Run a built-in query over a directory of source tables."""
    _write_or_show(
        discover_queries()[options.query](_get_or_create_session(), options.data),
        options,
    )


def _list(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    lake, plan, source, output = (ArgumentParser(add_help=False) for _ in range(4))
    lake.add_argument("--lake", required=True, help="the lake's root folder")
    lake.add_argument(
        "--name", default="tempolake", help="the prefix of its catalog databases"
    )
    plan.add_argument(
        "--plan", help="a JSON file of tables; by default the five star tables"
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument("--jdbc-url", help="a database that holds the tables")
    readers_help = "connections per table, unless the plan says"
    source.add_argument(
        "--readers", type=int, default=Connection.max_readers, help=readers_help
    )
    output.add_argument("--output", help="write all rows to this new Parquet folder")
    output.add_argument(
        "--show", type=int, default=50, help="otherwise, print this many rows"
    )

    parser = ArgumentParser(prog="tempolake")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    add_command("refresh", _refresh, lake, plan, source).add_argument(
        "--backfill",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FROM_DATE"),
    )
    add_command("runs", _runs, lake, output).add_argument(
        "--alerts", action="store_true"
    )
    ingest = add_command("ingest", _ingest, lake, plan, source)
    ingest.add_argument("--table", help="copy only this table")
    ingest.add_argument(
        "--from-date", help="copy all rows changed after this, whatever the mark"
    )
    capture = add_command("capture", _capture, lake, output)
    capture.add_argument("table")
    capture.add_argument(
        "--snapshot", required=True, help="Parquet files with the whole table"
    )
    capture.add_argument(
        "--keys", required=True, nargs="+", help="the columns that identify a row"
    )
    add_command("silver", _silver, lake, plan)
    gold = add_command("gold", _gold, lake, plan)
    gold.add_argument(
        "--force", action="store_true", help="rebuild reports even without new rows"
    )
    add_command("live", _live, lake).add_argument("table", choices=list(LIVE_TABLES))
    add_command("serve", _serve, lake, output).add_argument(
        "report", choices=list(_REPORTS)
    )
    history = add_command("history", _history, lake, plan, output)
    history.add_argument("table")
    mode_group = history.add_mutually_exclusive_group(required=True)
    parse_timestamp = datetime.fromisoformat
    mode_group.add_argument(
        "--closed", action="store_true", help="all superseded versions"
    )
    mode_group.add_argument("--keys", nargs="+", help="all versions of these keys")
    mode_group.add_argument(
        "--at", type=parse_timestamp, help="the versions in force at a moment"
    )
    mode_group.add_argument(
        "--between", type=parse_timestamp, nargs=2, help="what changed in a period"
    )
    add_command("join", _join, lake, plan, output).add_argument(
        "spec", help="a JSON list of tables"
    )
    add_command("reconcile", _reconcile, lake, plan, source, output).add_argument(
        "table"
    )
    add_command("repair", _repair, lake, plan, output)
    compact = add_command("compact", _compact, lake, plan)
    compact.add_argument("table")
    compact.add_argument(
        "--by", help="the column whose date counts; by default the change column"
    )
    erase = add_command("erase", _erase, lake, plan)
    erase.add_argument(
        "ids", help="Parquet files with the ids in a column named like the key"
    )
    erase.add_argument("--key", default="user_id")
    add_command("monitor", _monitor, lake, plan).add_argument(
        "--every", default="10 seconds"
    )
    query = add_command("query", _query, output)
    query.add_argument("query", choices=list(discover_queries()), metavar="QUERY")
    query.add_argument("--data", required=True, help=_DATA_HELP)
    add_command("list", _list)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(options: Namespace) -> Lake:
    return Lake(_get_or_create_session(), options.lake, options.name)


def _load_plan(options: Namespace) -> LakePlan:
    return (
        plan_from_json(Path(options.plan).read_text("utf-8"))
        if options.plan
        else STAR_PLAN
    )


def _build_source_opener(options: Namespace) -> SourceOpener:
    spark = _get_or_create_session()
    if options.data:
        return lambda spec: FrameSource(
            spark.read.parquet(f"{options.data}/{spec.table}.parquet")
        )
    env_values = {
        key: os.environ.get(name) for key, name in CREDENTIAL_VARIABLES.items()
    }
    credentials = {key: value for key, value in env_values.items() if value}

    def open_table(spec: IngestSpec) -> JdbcSource:
        connection = Connection(
            options.jdbc_url, credentials, spec.readers or options.readers
        )
        return JdbcSource(spark, connection, spec.schema, spec.table, spec.split_column)

    return open_table


def _print_runs(runs: Sequence[IngestRun]) -> None:
    for run in runs:
        print(f"{run.table}: {run.rows_copied} rows copied, mark {run.new_mark}")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
