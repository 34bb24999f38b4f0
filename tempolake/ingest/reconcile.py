"""Analyze the rows that a strict high watermark skips when a table is extracted after each load."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tempolake.model import EMPTY_LOAD, LOAD
from tempolake.sources.changes import bound


def find_missed_rows(changes: DataFrame, key: str, change_column: str) -> DataFrame:
    """Return rows that are never ingested, with their load's watermark (`mark`) and a `reason`.

    `lost` is true if no other row with the same key is ingested either.
    """
    changed_at = col(change_column)
    watermark = col("mark")
    reason = (
        when(changed_at.isNull(), "no_timestamp")
        .when(changed_at == watermark, "at_mark")
        .when(changed_at < watermark, "below_mark")
    )
    load_watermark = _watermark_for_load(_get_prior_watermarks(changes, change_column))
    labeled_df = changes.select(
        key, LOAD, changed_at, load_watermark.alias("mark")
    ).withColumn("reason", reason)
    missed_df = labeled_df.filter(col("reason").isNotNull()).distinct()
    ingested_keys = labeled_df.filter(col("reason").isNull()).select(key).distinct()
    flagged_keys = ingested_keys.withColumn("lost", lit(False))
    return missed_df.join(flagged_keys, key, "left").fillna({"lost": True})


def evaluate_lookback_windows(
    changes: DataFrame, change_column: str, hours: Sequence[int]
) -> DataFrame:
    """Count the late rows that each lookback window would capture and the rows it would re-read.

    A row is late if its change value is at or below the watermark of the first load containing it,
    so ingestion without a lookback skips it. Duplicates and unchanged copies count as one late row
    because a lookback stores them once. Each copy still counts as a re-read in every later run
    whose lookback window includes it.
    """
    watermarks = _get_prior_watermarks(changes, change_column)
    data_columns = [name for name in changes.columns if name != LOAD]
    prior_counts = [count_if(col(LOAD) < load_no) for load_no in watermarks]
    deduped_df = changes.groupBy(*data_columns).agg(
        F.min(LOAD).alias(LOAD), array(prior_counts).alias("copies")
    )
    changed_at = col(change_column)
    load_watermark = _watermark_for_load(watermarks)

    def build_metrics(lookback_hours: int) -> Column:
        eligible_until = changed_at + lit(timedelta(hours=lookback_hours))
        reread_counts = [
            when(eligible_until > watermark, col("copies")[index]).otherwise(0)
            for index, watermark in enumerate(watermarks.values())
        ]
        return struct(
            lit(lookback_hours).alias("lookback_hours"),
            count_if(changed_at <= load_watermark).alias("late_rows"),
            count_if(
                (changed_at <= load_watermark) & (eligible_until > load_watermark)
            ).alias("caught_rows"),
            coalesce(F.sum(sum(reread_counts)), lit(0)).alias("reread_rows"),
        )

    return deduped_df.agg(array(*map(build_metrics, hours)).alias("all")).select(
        inline("all")
    )


def _get_prior_watermarks(changes: DataFrame, change_column: str) -> dict[int, Column]:
    """Map each load number to the maximum change value of all earlier loads, as a literal."""
    max_expr = F.max(change_column)
    load_maxima = changes.groupBy(LOAD).agg(max_expr, max_expr.cast("string")).collect()
    watermarks = {}
    running_max = None
    watermark = None
    for load_no, max_value, max_value_str in sorted(load_maxima) or [
        (EMPTY_LOAD, None, None)
    ]:
        watermarks[load_no] = bound(changes, change_column, watermark)
        if max_value is not None and (running_max is None or max_value > running_max):
            running_max, watermark = max_value, max_value_str
    return watermarks


def _watermark_for_load(watermarks: dict[int, Column]) -> Column:
    return map_from_arrays(lit(list(watermarks)), array(*watermarks.values()))[
        col(LOAD)
    ]
