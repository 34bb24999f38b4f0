"""Compute the changes between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, first, lit, struct, when

OPERATION = "operation"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with its `operation` and new values (old ones for deletes).

    Each snapshot must have one row per key, apart from exact duplicates. Key and value comparisons
    are null-safe, and a column missing from a snapshot is treated as null. The snapshots are
    compared in a single aggregation.
    """
    combined_df = before.withColumn("_new", lit(False)).unionByName(
        after.withColumn("_new", lit(True)), allowMissingColumns=True
    )
    values = struct(
        *(name for name in combined_df.columns if name not in (*keys, "_new"))
    )
    old = col("old")
    new = col("new")
    is_new = col("_new")
    operation = when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    return (
        combined_df.groupBy(*keys)
        .agg(
            first(when(~is_new, values), ignorenulls=True).alias("old"),
            first(when(is_new, values), ignorenulls=True).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(*keys, operation.alias(OPERATION), coalesce(new, old).alias("row"))
        .select(*keys, OPERATION, "row.*")
    )
