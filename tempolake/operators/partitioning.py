"""Repartition by row count so that task size stays constant as a table grows.

Adaptive query execution (AQE) sizes partitions by compressed bytes and never exceeds the session's
shuffle partition count. Narrow rows compress so well that each task can get many millions of them.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Return the partition count for `size` rows, with at least one partition per core."""
    return max(ceil(size / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by `keys` for a stage that processes about `size` rows in total."""
    return rows.repartition(estimate_num_partitions(rows.sparkSession, size), *keys)
