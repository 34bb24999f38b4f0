"""JSON configuration for a lake's tables and the joins between them.

A plan has a list `tables` and, optionally, the names of the `reports` to refresh and the flags
`count_once` and `check_reports`. Each table has these fields, of which the first two are required:

    table, change_column            the source table and its watermark column
    keys                            primary key columns; without them, rows are only staged
    schema, split_column, readers   the database schema, and how to partition the read
    from_date, lookback_hours       a backfill start date, or a lookback from the watermark
    delivery_column                 the batch number column; generated by the lake if omitted
    unique_by                       deduplication keys for silver
    clean, steps                    the name of a built-in cleaning step, and steps to run after it
    columns, rescue                 the expected schema as DDL, and whether silver enforces it
    target, history, untracked      the gold table and its SCD Type 2 settings
    rules                           named SQL conditions that staged rows must satisfy
    deletes                         a table of delete records

A step has either a `column` to add or replace and its SQL `expression`, or a list of columns to
`drop`. Steps run in order, each on the output of the previous one.

`deletes` has the delete feed's `table`, its watermark `change_column` and, optionally, its `schema`
and the deletion timestamp column, `deleted_at`. Delete records must contain the table's keys.

A join is a list of entries with a `table`, an `alias`, its `columns` and, after the first, a
`condition`.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tempolake.gold.change_flow import DeleteFeed, FlowSpec
from tempolake.gold.tables import REPORTS
from tempolake.ingest.incremental import IngestSpec
from tempolake.operators.expectations import Rules
from tempolake.operators.joins import JoinStep
from tempolake.operators.scd import ARRIVAL, ChangeSpec
from tempolake.plans.refresh import FeedPlan, LakePlan, TablePlan
from tempolake.silver.stream import SilverSpec
from tempolake.silver.tables import clean_tracks, upper_names

CLEANING_STEPS = {"clean_tracks": clean_tracks, "upper_names": upper_names}

CleaningStep = Callable[[DataFrame], DataFrame]


def plan_from_json(text: str) -> LakePlan:
    """Parse a JSON document into a `LakePlan`. Unknown fields and names raise an error."""
    return build_lake_plan(**json.loads(text))


def join_steps_from_json(
    text: str, read_table: Callable[[str], DataFrame]
) -> list[JoinStep]:
    """Parse a JSON list into the steps of a star join."""
    return [
        JoinStep(**entry | {"table": read_table(entry["table"])})
        for entry in json.loads(text)
    ]


def build_lake_plan(
    *,
    tables: Sequence[Mapping[str, Any]],
    reports: Sequence[str] = (),
    count_once: bool = False,
    check_reports: bool = False,
) -> LakePlan:
    """Build a `LakePlan` from the fields of a parsed JSON config."""
    reports_by_name = {report.name: report for report in REPORTS}
    table_plans = [_build_table_plan(**table_config) for table_config in tables]
    return LakePlan(
        table_plans,
        [reports_by_name[name] for name in reports],
        count_once,
        check_reports,
    )


def _build_table_plan(
    *,
    table: str,
    change_column: str,
    keys: Sequence[str] = (),
    schema: str | None = None,
    split_column: str | None = None,
    readers: int | None = None,
    from_date: str | None = None,
    lookback_hours: float = 0,
    delivery_column: str | None = None,
    unique_by: Sequence[str] = (),
    clean: str | None = None,
    steps: Sequence[Mapping[str, Any]] = (),
    columns: str | None = None,
    rescue: bool = False,
    target: str | None = None,
    history: bool = False,
    untracked: Sequence[str] | None = None,
    rules: Rules | None = None,
    deletes: Mapping[str, str] | None = None,
) -> TablePlan:
    if (history or deletes) and not keys:
        raise ValueError(f"{table} needs keys to keep a history or to obey deletes")
    delivery_cols = (delivery_column,) if delivery_column else ()
    ingest_spec = IngestSpec(
        table,
        change_column,
        from_date=from_date,
        lookback=timedelta(hours=lookback_hours),
        delivery_columns=delivery_cols,
        schema=schema,
        split_column=split_column,
        readers=readers,
    )
    transforms = [CLEANING_STEPS[clean]] if clean else []
    transforms += [_build_cleaning_step(**step) for step in steps]
    silver_spec = SilverSpec(
        table,
        clean=(
            partial(reduce, lambda df, step: step(df), transforms)
            if transforms
            else None
        ),
        unique_by=tuple(unique_by),
        first_by=delivery_cols,
        declared=columns,
        rescue=rescue,
        number_arrivals=bool(keys) and not delivery_cols,
    )
    untracked_cols = None if untracked is None else tuple(untracked)
    change_spec = ChangeSpec(
        tuple(keys), change_column, delivery_cols or (ARRIVAL,), untracked_cols
    )
    delete_plan, delete_feed = _notices(**deletes) if deletes else (None, None)
    target_name = target or table.lower()
    gold_spec = FlowSpec(
        table,
        target_name,
        change_spec if keys else None,
        history,
        rules or {},
        delete_feed,
    )
    return TablePlan(ingest_spec, silver_spec, gold_spec, delete_plan)


def _build_cleaning_step(
    *,
    column: str | None = None,
    expression: str | None = None,
    drop: Sequence[str] | None = None,
) -> CleaningStep:
    if column and expression and drop is None:
        return lambda df: df.withColumn(column, expr(expression))
    if isinstance(drop, list | tuple) and not (column or expression):
        return lambda df: df.drop(*drop)
    raise ValueError(
        "a step has either a column and an expression, or a list of columns to drop"
    )


def _notices(
    *,
    table: str,
    change_column: str,
    schema: str | None = None,
    deleted_at: str = "deleted_at",
) -> tuple[FeedPlan, DeleteFeed]:
    plan = FeedPlan(IngestSpec(table, change_column, schema=schema), SilverSpec(table))
    return plan, DeleteFeed(table, deleted_at)
