"""Union the results for several tables into one report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name as a leading column named by `label_col`."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return the `row_count` of each table, including empty tables."""
    row_count = count("*").alias("row_count")
    return union_with_label(
        {name: df.agg(row_count) for name, df in tables.items()}, label_col
    )
