"""Top-k ranking per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. Nulls form their own group.

    Spark applies the limit in every task before the shuffle, so at most `k` rows per group and
    task are shuffled, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`. Null keys compare as equal."""
    return top_k_per_group(df, keys, order_by, 1, "_nth").drop("_nth")


def first_per_new_key(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Deduplicate like `first_per_key` and exclude keys in `existing_df`, in a single shuffle."""
    existing_keys = existing_df.select(*keys, lit(True).alias("_seen"))
    union_df = df.unionByName(existing_keys, allowMissingColumns=True)
    return (
        first_per_key(union_df, keys, [desc("_seen"), *order_by])
        .filter("_seen IS NULL")
        .drop("_seen")
    )
