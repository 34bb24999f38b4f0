"""Erase accounts, or any other ids, from all layers of a lake without breaking its streams."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tempolake.gold.change_flow import ChangeFlow
from tempolake.gold.reports import Report
from tempolake.gold.tables import refresh_report
from tempolake.ingest.bronze import Bronze
from tempolake.lake import Lake, Table
from tempolake.lake.erased_keys import filter_by_keys, record_erased_ids
from tempolake.maintenance.erasure import erase_from_files, erase_from_table
from tempolake.parallel import parallel_map
from tempolake.plans.refresh import LakePlan
from tempolake.scratch import materialize


def erase_from_lake(
    lake: Lake, plan: LakePlan, key: str, ids: DataFrame
) -> Counter[str]:
    """Delete every row whose `key` column matches `ids`, and prevent its re-ingestion.

    Only the ids are recorded, so that later loads, backfills and replays skip their rows. A gold
    key whose row is erased falls back to its latest remaining row, and reports are rebuilt.
    Watermarks and stream checkpoints are unchanged. Each run covers all ids recorded so far, so
    it also completes an interrupted run. It must not run concurrently with a refresh.

    Returns erased row counts by `<layer>.<table>`. Gold targets count rows that were visible.
    """
    spark, ids = lake.spark, record_erased_ids(lake, key, ids)
    flows = [ChangeFlow(lake, spec) for spec in plan.flows if spec.changes]
    visible_counts = parallel_map(
        spark, lambda flow: _rebuild_affected_keys(flow, ids), flows
    )
    erased_counts = Counter(
        {
            f"gold.{flow.spec.target}": count
            for flow, count in zip(flows, visible_counts)
        }
    )

    def erase_rows(qualified_name: str) -> int:
        layer, _, name = qualified_name.partition(".")
        if layer == "bronze":
            return _erase_from_bronze(Bronze(lake, name), ids)
        return erase_from_table(Table(lake, layer, name), ids)

    qualified_names = [f"bronze.{name}" for name in Bronze.tables(lake)]
    qualified_names += [
        f"{layer}.{name}" for layer in ("silver", "gold") for name in lake.tables(layer)
    ]
    erased_counts.update(
        dict(zip(qualified_names, parallel_map(spark, erase_rows, qualified_names)))
    )

    def rebuild_report(report: Report) -> None:
        refresh_report(
            lake, plan.flows, report, plan.count_once, plan.check_reports, force=True
        )

    parallel_map(spark, rebuild_report, plan.reports)
    return erased_counts


def _rebuild_affected_keys(flow: ChangeFlow, ids: DataFrame) -> int:
    """Rebuild the affected keys from staging and return the count of target rows matching `ids`."""
    target, (key,) = flow.target, ids.columns
    if key not in target.schema.names or target.last_batch() is None:
        return 0
    affected_keys = materialize(filter_by_keys(target.read(), ids).select(target.keys))
    count = affected_keys.count()
    if count and key not in target.keys:
        target.rebuild(
            affected_keys, filter_by_keys(flow.staging.table.files(), ids, "left_anti")
        )
    return count


def _erase_from_bronze(bronze: Bronze, ids: DataFrame) -> int:
    """Erase `ids` from bronze deliveries one schema at a time, as bronze has no common schema."""
    erased_count = 0
    for deliveries in bronze.by_layout(bronze.deliveries()).values():
        schema = bronze.infer_schema(deliveries[0])
        if key_fields := [
            field for field in schema if field.name.lower() == ids.columns[0].lower()
        ]:
            locations = [delivery.location for delivery in deliveries]
            erased_count += erase_from_files(
                locations, StructType(key_fields), ids, bronze.control
            )
    return erased_count
