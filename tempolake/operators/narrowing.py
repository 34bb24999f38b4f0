"""Look up a batch's keys in a much larger table without shuffling that table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tempolake.operators.bloom import BloomFilter
from tempolake.operators.joins import fits_broadcast, null_safe_join

# Keys compress so well that file size is a poor estimate, so the row count is capped too.
MAX_BROADCAST_KEYS = 200_000
_LOSSLESS_STRING_CAST_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose key is in `keys_df`, possibly with a few false positives.

    `keys_df` holds only key columns, and matching is null-safe. Small key sets are broadcast. In
    large ones, keys above the table's maximum are new and need no lookup. The rest go into a Bloom
    filter, and their minimum lets the scan skip older files.
    """
    if _can_broadcast_keys(keys_df):
        return null_safe_join(df, keys_df, keys_df.columns, "left_semi")
    return _apply_bloom_filter(*_filter_to_common_range(df, keys_df))


def matching(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter like `prefilter_by_keys`, with no false positives. Shuffles scale with `keys_df`."""
    if not _can_broadcast_keys(keys_df):
        df, keys_df = _filter_to_common_range(df, keys_df)
        df = _apply_bloom_filter(df, keys_df)
        keys_df = keys_df.distinct().hint("merge")
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def _can_broadcast_keys(keys_df: DataFrame) -> bool:
    return fits_broadcast(keys_df) and keys_df.count() <= MAX_BROADCAST_KEYS


def _filter_to_common_range(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop lookup keys above the maximum in `df`, and rows of `df` below the minimum lookup key."""
    if isinstance(
        _resolve_common_types(df, keys_df)[0].dataType, _LOSSLESS_STRING_CAST_TYPES
    ):
        key = col(keys_df.columns[0])
        keys_df = keys_df.filter(
            key.isNull() | (key <= _aggregate_as_literal(df, F.max(key)))
        )
        df = df.filter(
            key.isNull() | (key >= _aggregate_as_literal(keys_df, F.min(key)))
        )
    return df, keys_df


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a Bloom filter sized for the distinct keys in `keys_df`."""
    cast_keys = {
        f"_filter_key_{i}": col(field.name).cast(field.dataType)
        for i, field in enumerate(_resolve_common_types(df, keys_df))
    }
    keys_df = keys_df.withColumns(cast_keys)
    (key_count,) = keys_df.agg(approx_count_distinct(xxhash64(*cast_keys))).first()
    bloom = BloomFilter(list(cast_keys), key_count)
    slots = keys_df.groupBy(expr(bloom.slot)).agg(expr(bloom.bits))
    filtered_df = df.withColumns(cast_keys).join(
        broadcast(slots), expr(bloom.passes), "left_semi"
    )
    return filtered_df.drop(*cast_keys)


def _resolve_common_types(df: DataFrame, keys_df: DataFrame) -> StructType:
    return df.select(keys_df.columns).union(keys_df).schema


def _aggregate_as_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Evaluate an aggregate and return it as a typed literal, to allow predicate pushdown."""
    agg_df = df.agg(agg_expr.alias("value"))
    (value_str,) = agg_df.select(col("value").cast("string")).collect()[0]
    return lit(value_str).cast(agg_df.schema[0].dataType)
