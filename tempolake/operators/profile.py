"""Exact statistics for every column of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StringType, StructField


def profile_columns(df: DataFrame, group_by: str) -> DataFrame:
    """Compute row, null and distinct counts of each other column per `group_by` value, in one scan.

    String columns also get a blank count and a maximum length.
    """
    stats = [_column_statistics(field) for field in df.schema if field.name != group_by]
    return (
        df.groupBy(group_by)
        .agg(array(stats).alias("all"))
        .select(group_by, inline("all"))
    )


def _column_statistics(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, StringType):
        blank_count = count_if(trim(column) == "")
        max_length = F.max(length(column))
    else:
        blank_count = lit(None).cast("long")
        max_length = lit(None).cast("int")
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        count_distinct(column).alias("distinct_count"),
        blank_count.alias("blank_count"),
        max_length.alias("max_length"),
    )
