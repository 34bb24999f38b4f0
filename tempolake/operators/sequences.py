"""Operators for time-ordered events: previous-event lookup and sessionization.

Keys may be heavily skewed, so no operator here sorts all of a key's events in a single task.
Events are split into time buckets, and each of a key's buckets is processed separately.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
)

from tempolake.functions.calendar import time_bucket
from tempolake.operators.numbering import with_global_row_number

# A key's bucket is skewed if it exceeds this fraction of all events, clamped to these row counts.
SKEW_THRESHOLD = 0.01
MIN_CROWD, MAX_CROWD = 10_000, 20_000_000
_SAMPLE_FRACTION = 0.01


def with_previous_event(
    events: DataFrame,
    key: str,
    time_col: str,
    tie_break: str,
    max_gap: timedelta,
    gaps_per_bucket: int = 4,
) -> DataFrame:
    """Add the key's preceding event as `previous`, keeping only events within `max_gap` of it.

    Events near the end of a bucket are replicated to the next one, where they serve only as
    predecessors. If a burst skews a time bucket, buckets are instead derived from a distributed
    sort of all events, which gives the same result at a higher cost. The input is read twice.
    """
    bucket_width = max_gap * gaps_per_bucket
    start_bucket = time_bucket(col(time_col), bucket_width)
    end_bucket = time_bucket(col(time_col) + lit(max_gap), bucket_width)
    df = events
    if _is_skewed(events, key, start_bucket):
        df = with_global_row_number(events, [key, time_col, tie_break], "_position")
        start_bucket, end_bucket = (
            floor((col("_position") + n) / MIN_CROWD) for n in (0, 1)
        )

    window = Window.partitionBy(key, "_slot").orderBy(time_col, tie_break)
    buckets = posexplode(sequence(start_bucket, end_bucket)).alias("_lent", "_slot")
    return (
        df.select(*events.columns, buckets)
        .withColumn("previous", lag(struct(*events.columns)).over(window))
        .filter(
            (col("_lent") == 0)
            & (col(time_col) <= col("previous")[time_col] + lit(max_gap))
        )
        .drop("_lent", "_slot")
    )


def _is_skewed(events: DataFrame, key: str, bucket: Column) -> bool:
    """Estimate from a sample whether any key has too many events in one bucket for a task."""
    bucket_counts = events.sample(_SAMPLE_FRACTION, seed=0).groupBy(key, bucket).count()
    sample_stats = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    max_count, total_count = ((count or 0) / _SAMPLE_FRACTION for count in sample_stats)
    return max_count > min(max(total_count * SKEW_THRESHOLD, MIN_CROWD), MAX_CROWD)


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, summing `sum_cols`.

    Passing events as zero-length intervals sessionizes them, and existing sessions can be merged
    with new events in the same way. Intervals that start in the same bucket of width `max_gap`
    always merge. They are pre-aggregated, so the window processes one row per key and bucket.
    """
    aggs = [F.min(start).alias(start), F.max(end).alias(end)]
    aggs += [F.sum(name).alias(name) for name in sum_cols]
    buckets = intervals.groupBy(
        key, time_bucket(col(start), max_gap).alias("_slot")
    ).agg(*aggs)

    window = Window.partitionBy(key).orderBy("_slot")
    cutoff = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + lit(
        max_gap
    )
    return (
        buckets.withColumn("_after_gap", col(start) > cutoff)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(key, "_run")
        .agg(*aggs)
        .drop("_run")
    )
