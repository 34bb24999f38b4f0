"""Joins that handle data skew.

Spark automatically broadcasts a dimension it estimates to be small. For a larger one, an extra
scan of the fact table's join key detects the few hot keys that would overload a task. Fact rows
with hot or null keys are not shuffled: their dimension rows are broadcast instead. All other rows
go through a regular shuffle join, with no dimension rows replicated. Adaptive query execution
(AQE) alone would miss many hot keys, because it uses compressed size and their rows compress well.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    sequence,
    spark_partition_id,
    timestamp_diff,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tempolake.operators.conditions import extract_join_predicates, references_only
from tempolake.scratch import materialize

MAX_HOT_KEYS = 1000
# Dimension rows for hot keys are broadcast only if their count is within this limit.
MAX_HOT_ROWS = 100_000
RANGES_PER_BIN = 8
MAX_BINS = 20_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    size_in_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_in_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def hot_keys(rows: DataFrame, key: Column) -> list:
    """Return the keys, including null, that have more rows than an average shuffle partition.

    Hot keys bypass the shuffle, so the average is recomputed after excluding each one.
    """
    max_keys = min(_get_shuffle_partitions(rows), MAX_HOT_KEYS)
    sketch = call_function("approx_top_k", key, lit(max_keys), lit(16 * max_keys))
    row_count, non_null_count, top_keys = rows.agg(
        F.count("*"), F.count(key), sketch
    ).collect()[0]
    key_counts = Counter(
        dict(map(tuple, top_keys or ())) | {None: row_count - non_null_count}
    )
    hot_values, remaining_count = [], row_count
    for value, count in key_counts.most_common():
        if count <= max(remaining_count / max_keys, 1):
            break
        hot_values.append(value)
        remaining_count -= count
    return hot_values


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension of any size on `key`. Null keys never match.

    `how` may be inner or any left join. When chaining joins, pass the original fact table as
    `origin`. Hot keys are detected on it, which avoids running earlier joins just to count keys.
    """
    dimension = dimension.withColumnRenamed(key, "_key")
    predicate = col(key) == col("_key")
    if condition is not None:
        predicate &= condition
    if fits_broadcast(dimension):
        return facts.join(dimension, predicate, how).drop("_key")
    join_keys = [(col(key), col("_key"))]
    return _skew_join(facts, dimension, join_keys, predicate, how, origin).drop("_key")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    condition: Column,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension like `lookup`, but on a join condition.

    A broadcastable dimension supports any condition. A larger one requires an equi-join predicate,
    or a range predicate that bounds a numeric or temporal fact value by two dimension values.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, condition, how)
    predicates = extract_join_predicates(facts, dimension, condition)
    if predicates.keys:
        if origin is not None and not references_only(
            origin, facts, dimension, condition
        ):
            origin = None
        return _skew_join(facts, dimension, predicates.keys, condition, how, origin)
    if predicates.ranges:
        return _binned_range_join(
            facts, dimension, predicates.ranges[0], condition, how
        )
    raise ValueError(
        "a table too large to broadcast needs an equality or a two-sided range in its join "
        f"condition, or every fact would be compared with all its rows: {condition}"
    )


def materialize_for_joins(facts: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Materialize expensive facts if joining these dimensions would scan them more than once."""
    return (
        facts
        if all(map(fits_broadcast, dimensions))
        else materialize(facts, packed=True)
    )


def with_membership_flag(
    facts: DataFrame, dimension: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean column `flag` for whether the key exists in the dimension (false for null).

    A dimension too large to broadcast is anti-joined with the distinct fact keys. The missing keys
    are usually few enough to broadcast instead, which avoids shuffling the facts.
    """
    dim_keys = dimension.select(key).distinct()
    if fits_broadcast(dim_keys):
        return lookup(facts, dim_keys.withColumn(flag, lit(True)), key, "left").fillna(
            {flag: False}
        )
    missing_keys = materialize(
        facts.select(key).distinct().join(dim_keys, key, "left_anti")
    )
    flagged_df = lookup(facts, missing_keys.withColumn(flag, lit(False)), key, "left")
    return flagged_df.withColumn(flag, coalesce(flag, col(key).isNotNull()))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class JoinStep:
    """One table in a star join. `columns` and `condition` are SQL and may use earlier aliases."""

    table: DataFrame
    alias: str
    columns: Sequence[str] = ()
    condition: str | None = None


def star_join(steps: Sequence[JoinStep]) -> DataFrame:
    """Left-join each step to the first, in order, and select the columns of all steps."""
    base_step, *dimension_steps = steps
    joined_df = origin = base_step.table.alias(base_step.alias)
    for step in dimension_steps:
        if not step.condition:
            raise ValueError(f"join step {step.alias!r} needs a condition")
        dimension = step.table.alias(step.alias)
        joined_df = join_dimension(
            joined_df, dimension, expr(step.condition), "left", origin
        )
    return joined_df.selectExpr(*(column for step in steps for column in step.columns))


def _skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[tuple[Column, Column]],
    condition: Column,
    how: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join hot and cold keys separately. A composite key is hot if all of its columns are."""
    is_hot_fact, is_hot_dim = [], []
    for fact_key, dim_key in keys:
        (common_field,) = facts.select(fact_key).union(dimension.select(dim_key)).schema
        fact_key, dim_key = (
            _normalize_join_key(key, common_field.dataType)
            for key in (fact_key, dim_key)
        )
        hot_values = hot_keys(facts if origin is None else origin, fact_key)
        if not hot_values:
            return facts.join(dimension, condition, how)
        non_null_values = [value for value in hot_values if value is not None]
        is_hot_fact.append(fact_key.isNull() | fact_key.isin(non_null_values))
        is_hot_dim.append(dim_key.isNull() | dim_key.isin(non_null_values))
    is_hot_fact = reduce(and_, is_hot_fact)
    is_hot_dim = reduce(and_, is_hot_dim)
    cold_df = facts.filter(~is_hot_fact).join(
        dimension.filter(~is_hot_dim), condition, how
    )
    return cold_df.union(
        _join_hot_keys(
            facts.filter(is_hot_fact), dimension.filter(is_hot_dim), condition, how
        )
    )


def _normalize_join_key(key: Column, kind: DataType) -> Column:
    """Cast a join key to the common type, and hash it unless it is an integer, date or string."""
    is_simple_type = isinstance(kind, IntegralType | DateType) or kind == StringType()
    return (
        key.cast(kind)
        if is_simple_type
        else when(key.isNotNull(), xxhash64(key.cast(kind)))
    )


def _join_hot_keys(
    facts: DataFrame, dimension: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Broadcast the hot keys' dimension rows, or use a salted join if there are too many."""
    if dimension.count() <= MAX_HOT_ROWS:
        return facts.join(broadcast(dimension), condition, how)
    num_salts = _get_shuffle_partitions(facts)
    salted_facts = facts.withColumn("_lane", spark_partition_id() % num_salts)
    salted_dim = dimension.withColumn(
        "_copy", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salt_matches = col("_lane") == col("_copy")
    return salted_facts.join(salted_dim, condition & salt_matches, how).drop(
        "_lane", "_copy"
    )


def _binned_range_join(
    facts: DataFrame,
    dimension: DataFrame,
    between: tuple[Column, Column, Column],
    condition: Column,
    how: str,
) -> DataFrame:
    """Run a range join as an equi-join between each value's bin and every bin a range overlaps.

    Bin edges are quantiles of the range bounds, so each bin holds a similar number of bounds even
    when their distribution is skewed or some ranges are open-ended.
    """
    common_type = (
        facts.join(dimension, condition).select(coalesce(*between)).schema[0].dataType
    )
    value, lower, upper = (
        _to_double(operand.cast(common_type), common_type) for operand in between
    )
    num_bins = min(max(dimension.count() // RANGES_PER_BIN, 2), MAX_BINS)
    bounds = dimension.select(explode(array(lower, upper)).alias("bound"))
    edges = bounds.approxQuantile(
        "bound", [i / num_bins for i in range(1, num_bins)], 1 / num_bins
    )
    edges = sorted(set(edges))
    overlapping_bins = explode(
        sequence(_bin_index(lower, edges), _bin_index(upper, edges))
    )
    return _skew_join(
        facts.withColumn("_bin", _bin_index(value, edges)),
        dimension.filter(lower <= upper).withColumn("_touched", overlapping_bins),
        [(col("_bin"), col("_touched"))],
        condition & (col("_bin") == col("_touched")),
        how,
    ).drop("_bin", "_touched")


def _bin_index(value: Column, edges: list[float]) -> Column:
    """Return the number of bin edges at or below `value`, using binary search."""
    edge_array = from_json(lit(json.dumps(edges)), "ARRAY<DOUBLE>")
    strides = lit([1 << power for power in range(len(edges).bit_length(), -1, -1)])

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = try_element_at(edge_array, index + stride) <= value
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance_index)


def _to_double(value: Column, kind: DataType) -> Column:
    """Convert a numeric or temporal value to a double, preserving sort order."""
    if isinstance(kind, DateType | TimestampNTZType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return timestamp_diff("SECOND", epoch, value.cast("timestamp_ntz")).cast(
            "double"
        )
    if isinstance(kind, NumericType | TimestampType):
        return value.cast("double")
    raise ValueError(
        f"a range over a large table must be of numbers or times, not {kind}"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
