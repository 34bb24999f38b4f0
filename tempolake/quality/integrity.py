"""Checks for primary and foreign key constraints, which Parquet tables don't enforce."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tempolake.model import LOAD
from tempolake.operators.joins import with_membership_flag


def count_key_violations(keys_df: DataFrame) -> DataFrame:
    """Return cumulative counts of null, distinct and duplicated primary keys per table and load.

    `keys_df` has a `table_name`, `key` and `load_no` for every stored row. A key is counted as
    distinct in the load where it first appears and as a violation in the load where it is first
    duplicated, so a single pass gives the running counts for all loads.
    """
    row_count = col("rows")
    has_key = col("key").isNotNull()
    key_window = Window.partitionBy("table_name", "key").orderBy(LOAD)
    running_count = col("rows_after")
    per_load_df = (
        keys_df.groupBy("table_name", "key", LOAD)
        .agg(count("*").alias("rows"))
        .withColumn("rows_after", F.sum(row_count).over(key_window))
        .groupBy("table_name", LOAD)
        .agg(
            F.sum(row_count).alias("rows_loaded"),
            F.sum(when(has_key, 0).otherwise(row_count)).alias("null_keys"),
            count_if(has_key & (running_count == row_count)).alias("distinct_keys"),
            count_if(
                has_key & (running_count > 1) & (running_count - row_count <= 1)
            ).alias("violated_keys"),
        )
    )
    table_window = Window.partitionBy("table_name").orderBy(LOAD)
    count_columns = ("null_keys", "distinct_keys", "violated_keys")
    return per_load_df.select(
        "table_name",
        LOAD,
        "rows_loaded",
        F.sum("rows_loaded").over(table_window).alias("rows_total"),
        *(F.sum(name).over(table_window).alias(name) for name in count_columns),
    )


def find_missing_keys(
    child_df: DataFrame, primary_key: str, dimension_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return non-null foreign keys missing from the dimension, with their counts and first load."""
    return (
        with_membership_flag(
            child_df.filter(col(foreign_key).isNotNull()),
            dimension_df,
            foreign_key,
            "known",
        )
        .filter(~col("known"))
        .groupBy(col(foreign_key).alias("missing_key"))
        .agg(
            count("*").alias("referring_rows"),
            count_distinct(primary_key).alias("referring_keys"),
            F.min(LOAD).alias("first_load"),
        )
    )
