"""Audits of merge outcomes, stale attributes, double counting and date keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tempolake.functions.calendar import week_start
from tempolake.model import LOAD
from tempolake.operators.joins import null_safe_join

_OUTCOMES = ("unsequenced", "inserted", "stale", "unchanged", "updated")


def merge_audit(changes_df: DataFrame, key: str, sequence_by: str) -> DataFrame:
    """Count each load's duplicate rows, and its remaining rows by upsert outcome.

    Exact duplicates are counted and removed first, which should leave one row per key and load.
    """
    sequence = col(sequence_by)
    stored = col("stored")
    values = struct(*(name for name in changes_df.columns if name not in (key, LOAD)))
    candidate = when(
        sequence.isNotNull(), struct(sequence, LOAD, values.alias("values"))
    )
    prior_loads_window = (
        Window.partitionBy(key).orderBy(LOAD).rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = (
        when(sequence.isNull(), "unsequenced")
        .when(stored.isNull(), "inserted")
        .when(sequence < stored[sequence_by], "stale")
        .when(values.eqNullSafe(stored["values"]), "unchanged")
        .otherwise("updated")
    )
    return (
        changes_df.groupBy(*changes_df.columns)
        .agg(count("*").alias("copies"))
        .withColumn("stored", F.max(candidate).over(prior_loads_window))
        .select(LOAD, "copies", outcome.alias("outcome"))
        .groupBy(LOAD)
        .agg(
            F.sum("copies").alias("received"),
            F.sum(col("copies") - 1).alias("repeated"),
            *(count_if(col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
    )


def count_stale_attributes(
    stored_df: DataFrame, current_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """For each attribute, count the keys present in both tables and those whose values differ."""
    latest_df = current_df.select(key, struct(*attributes).alias("current"))
    metrics = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("keys"),
            count_if(~col(name).eqNullSafe(col("current")[name])).alias("stale_keys"),
        )
        for name in attributes
    ]
    return (
        stored_df.join(latest_df, key)
        .agg(array(metrics).alias("all"))
        .select(inline("all"))
    )


def audit_double_counting(staged_df: DataFrame, upserted_df: DataFrame) -> DataFrame:
    """Compare weekly play counts and listening time between staging and the upserted fact table."""

    def aggregate_by_week(plays_df: DataFrame, prefix: str) -> DataFrame:
        return plays_df.groupBy(week_start("stream_timestamp").alias("week_start")).agg(
            count("*").alias(f"{prefix}_streams"),
            F.sum("listen_duration").alias(f"{prefix}_duration"),
        )

    return (
        null_safe_join(
            aggregate_by_week(staged_df, "staged"),
            aggregate_by_week(upserted_df, "gold"),
            ["week_start"],
            "left",
        )
        .fillna(0)
        .withColumn("excess_streams", col("staged_streams") - col("gold_streams"))
    )


def audit_date_keys(plays_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Count each day's plays whose date key resolves to that day, another day, or no date.

    `dates_df` must have one row per `date_key`.
    """
    day_diff = F.abs(datediff("calendar_date", "play_date"))
    conditions = {
        "unresolved": day_diff.isNull(),
        "matching": day_diff == 0,
        "mismatching": day_diff > 0,
    }
    play_counts_df = plays_df.groupBy(
        to_date("stream_timestamp").alias("play_date"), "date_key"
    ).count()
    return (
        play_counts_df.join(
            dates_df.select("date_key", "calendar_date"), "date_key", "left"
        )
        .groupBy("play_date")
        .agg(
            F.sum("count").alias("plays"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.max(day_diff).alias("max_days_off"),
        )
    )
