"""Shared DataFrame utilities. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    inline,
    lit,
    spark_partition_id,
)

from tempolake.lake.location import Draft, Location
from tempolake.scratch import materialize, scratch_folder

# Row count limit checked before broadcasting ids. Corresponds to a hash table of about 64 MB.
MAX_BROADCAST_IDS = 2_000_000

Store = Callable[[DataFrame], DataFrame]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, so other columns cannot interfere with operators."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep documents whose `doc_id` is in the materialized `ids`, or drop them with `left_anti`.

    Matching is null-safe. Texts are not shuffled if `ids` is small enough to broadcast.
    """
    ids = ids.select("doc_id").alias("listed")
    n_ids, n_non_null = ids.agg(count("*"), count("doc_id")).collect()[0]
    left_key = col("docs.doc_id")
    right_key = col("listed.doc_id")
    condition = (
        left_key == right_key if n_non_null == n_ids else left_key.eqNullSafe(right_key)
    )
    ids = broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids
    return docs.alias("docs").join(ids, condition, how)


def typed_literal(value: Any, ddl: str) -> Column:
    """Encode a list or record of any size as a single literal of type `ddl`."""
    return from_json(lit(json.dumps(value)), ddl)


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small list of records."""
    rows = inline(typed_literal(records, f"ARRAY<STRUCT<{ddl}>>"))
    return spark.range(1, numPartitions=1).select(rows)


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression, ordered by `order_by`.

    Running sums are computed within each range partition. Only the partition totals are collected,
    then broadcast as offsets to make those sums global.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_part", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    sum_exprs = [F.sum(expr).alias(name) for name, expr in exprs.items()]
    offsets, running_totals = [], dict.fromkeys(exprs, 0)
    for partition in sorted(partitioned.groupBy("_part").agg(*sum_exprs).collect()):
        offsets.append({"_part": partition["_part"], **running_totals})
        running_totals = {
            name: total + partition[name] for name, total in running_totals.items()
        }
    ddl = ", ".join(["_part INT", *(f"{name} BIGINT" for name in exprs)])
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: col(name) + F.sum(expr).over(window) - expr
        for name, expr in exprs.items()
    }
    joined = partitioned.join(
        broadcast(create_literal_df(df.sparkSession, offsets, ddl)), "_part"
    )
    return joined.withColumns(prefix_sums).drop("_part")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to temporary tables, deleted on exit."""
    with Draft(Location(spark, scratch_folder(spark))) as scratch_dir:

        def store(df: DataFrame) -> DataFrame:
            table = scratch_dir / uuid4().hex
            table.write_rows(df)
            return table.read_rows(df.schema)

        yield store
