"""Row numbering that avoids moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tempolake.operators.joins import lookup
from tempolake.scratch import materialize
from tempolake.sources.literal import literal_frame


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number sorted by `order_by`, which must not produce ties.

    Rows are numbered within each partition of a distributed sort. Only one count per partition is
    collected to the driver, to compute the partition offsets.
    """
    id_columns = {
        "_part": spark_partition_id(),
        "_local": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partitions = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_local")).collect()
    )
    start_numbers = accumulate((row_count for _, row_count, _ in partitions), initial=1)
    offsets_df = literal_frame(
        df.sparkSession,
        [
            (part_id, start - min_id)
            for (part_id, _, min_id), start in zip(partitions, start_numbers)
        ],
        "_part INT, _shift BIGINT",
    )
    return lookup(sorted_df, offsets_df, "_part").select(
        *df.columns, (col("_local") + col("_shift")).alias(output_col)
    )


def repeat_rows(
    df: DataFrame, count: Column, output_col: str, block: int = 10_000
) -> DataFrame:
    """Repeat each row `count` times, numbered from 1. Large counts are rebalanced in blocks."""
    block_starts = explode(sequence(lit(1).cast("long"), count, lit(block)))
    row_numbers = explode(sequence("_start", least(col("_start") + block - 1, count)))
    blocks_df = (
        df.filter(count > 0).withColumn("_start", block_starts).hint("rebalance")
    )
    return blocks_df.withColumn(output_col, row_numbers).drop("_start")
