"""Maintenance jobs over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tempolake.gold.tables import WEEKLY_KPIS
from tempolake.lake import Lake, Table
from tempolake.maintenance.erasure import erase_keys
from tempolake.maintenance.lake_erasure import erase_from_lake
from tempolake.model import CONTACTS, LANDING, LOAD, PLAYS, USER_DELETES, USERS, Feed
from tempolake.operators.stacking import row_counts
from tempolake.parallel import parallel_map
from tempolake.plans.reconcile import read_stored_layers
from tempolake.plans.refresh import PLANS, LakePlan
from tempolake.plans.replay import refresh_after_each_delivery
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame

PERSONAL_DATA = (USERS, PLAYS, LANDING, CONTACTS)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted accounts, including history, from every table holding them and report counts.

    Source files are never modified. The job writes its own copies, partitioned by delivery, and
    erases from those.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)

    def store_and_erase(feed: Feed) -> tuple:
        table = Table(lake, "source", feed.name)
        df = dataset.read(feed)
        table.declare(df.schema, [LOAD] if LOAD in df.columns else [])
        table.append(df)
        report = erase_keys(table, USERS.key, dataset.read(USER_DELETES))
        return (
            feed.name,
            report.rows_before,
            report.rows_erased,
            report.rows_after,
            report.keys_erased,
        )

    return literal_frame(
        spark,
        parallel_map(spark, store_and_erase, PERSONAL_DATA),
        "table_name STRING, rows_before BIGINT, rows_erased BIGINT, rows_after BIGINT, "
        "users_erased BIGINT",
    )


def user_erasure_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase each delivery's deleted accounts between lake refreshes and report counts per layer."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    tables = (USERS, PLAYS)
    plan = LakePlan([PLANS[table] for table in tables], [WEEKLY_KPIS])
    report_rows = []
    for load_no in refresh_after_each_delivery(
        dataset, lake, plan, *tables, USER_DELETES
    ):
        erased_counts = erase_from_lake(
            lake, plan, USERS.key, dataset.delivered_in(USER_DELETES, load_no)
        )
        layers = {
            name: (layer, table.name, df)
            for table in tables
            for layer, (name, df) in read_stored_layers(
                lake, PLANS[table], table.schema
            ).items()
        }
        remaining_counts = row_counts(
            {name: df for name, (*_, df) in layers.items()}
        ).collect()
        report_rows += [
            (load_no, *layers[name][:2], erased_counts[name], count)
            for name, count in remaining_counts
        ]
    return literal_frame(
        spark,
        report_rows,
        "load_no INT, layer STRING, table_name STRING, rows_erased BIGINT, rows_after BIGINT",
    )
