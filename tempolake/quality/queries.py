"""Data quality jobs over a dataset directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tempolake.functions.text import is_valid_email
from tempolake.gold.staging import Staging
from tempolake.lake import Lake, Table
from tempolake.model import (
    ARTISTS,
    CONTACTS,
    DATES,
    LANDING,
    LOAD,
    PLAYS,
    STAR,
    TRACKS,
    USERS,
    Feed,
    StarTable,
)
from tempolake.operators.conform import count_schema_mismatches
from tempolake.operators.expectations import Rules
from tempolake.operators.profile import profile_columns
from tempolake.operators.stacking import union_with_label
from tempolake.parallel import parallel_map
from tempolake.quality import audits
from tempolake.quality.integrity import find_missing_keys
from tempolake.quality.quarantine import Quarantine, with_rule_violations
from tempolake.silver.replay import replay_into_silver
from tempolake.sources.dataset import Dataset

STAGING_RULES = {
    USERS: {
        "id_present": "user_id IS NOT NULL",
        "dates_ordered": "end_date IS NULL OR end_date >= start_date",
    },
    ARTISTS: {"id_present": "artist_id IS NOT NULL"},
    TRACKS: {
        "artist_present": "artist_id IS NOT NULL",
        "duration_positive": "duration_sec > 0",
    },
    DATES: {"date_present": "calendar_date IS NOT NULL"},
    PLAYS: {
        "user_present": "user_id IS NOT NULL",
        "duration_not_negative": "listen_duration >= 0",
    },
}

# Foreign key relationships, as (child table, referenced dimension) pairs.
FOREIGN_KEYS = ((PLAYS, USERS), (PLAYS, TRACKS), (PLAYS, DATES), (TRACKS, ARTISTS))


def expectation_metrics(
    spark: SparkSession, data_dir: str, rules: Mapping[Feed, Rules] = STAGING_RULES
) -> DataFrame:
    """Stage each load with the given rules, and report passed, failed and dropped row counts."""
    lake = Lake.scratch(spark)
    staging_tables = {
        feed.name: Staging(lake, feed.name, rules[feed]) for feed in rules
    }
    for _ in replay_into_silver(Dataset(spark, data_dir), lake, *rules):
        parallel_map(
            spark,
            lambda name: staging_tables[name].refresh(Table(lake, "silver", name)),
            staging_tables,
        )
    metrics = {name: staging.metrics() for name, staging in staging_tables.items()}
    return union_with_label(metrics, "table_name").drop("batch_id")


def fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every play against rules and dimensions, and return the quarantined rows."""
    dataset = Dataset(spark, data_dir)
    quarantine = Quarantine(Lake.scratch(spark), "factstream")
    quarantine.append(
        0, with_rule_violations(*map(dataset.read, (PLAYS, USERS, TRACKS, DATES)))
    )
    return quarantine.faulty.read()


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys in plays and tracks that have no matching dimension row."""
    dataset = Dataset(spark, data_dir)
    missing_keys = {
        f"{table.name}.{dimension.key}": find_missing_keys(
            dataset.read(table), table.key, dataset.read(dimension), dimension.key
        )
        for table, dimension in FOREIGN_KEYS
    }
    return union_with_label(missing_keys, "reference")


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every stored email address as well formed or not."""
    return (
        Dataset(spark, data_dir)
        .read(CONTACTS)
        .withColumn("is_valid", is_valid_email("email"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column per load to detect drift in nulls, cardinality and string length."""
    dataset = Dataset(spark, data_dir)
    profiles = {
        table.name: profile_columns(dataset.read(table), LOAD) for table in STAR
    }
    return union_with_label(profiles, "table_name")


def fact_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's plays as duplicate, unsequenced, inserted, stale, unchanged or updated."""
    return audits.merge_audit(
        Dataset(spark, data_dir).read(PLAYS), PLAYS.key, PLAYS.change_column
    )


def kpi_double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much weekly KPIs from staging exceed those from the upserted fact table."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_double_counting(dataset.read(PLAYS), dataset.plays())


def silver_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale users and artists per column, given that silver keeps the first row per key."""
    dataset = Dataset(spark, data_dir)

    def audit_table(table: StarTable) -> DataFrame:
        current_df = dataset.current(table)
        attributes = current_df.drop(table.key, table.change_column).columns
        return audits.count_stale_attributes(
            dataset.first_delivered(table), current_df, table.key, attributes
        )

    return union_with_label(
        {table.name: audit_table(table) for table in (USERS, ARTISTS)}, "table_name"
    )


def landing_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing values that don't conform to the plays schema, per load and column."""
    return count_schema_mismatches(
        Dataset(spark, data_dir).read(LANDING), PLAYS.schema, LOAD
    )


def date_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of plays whose date key doesn't match their timestamp."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_date_keys(dataset.plays(), dataset.current(DATES))
