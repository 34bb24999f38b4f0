"""Enforce a declared schema on loosely typed rows by rejecting or rescuing mismatched data."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from tempolake.functions.casts import strict_cast

RESCUED_COLUMNS = "rescued_columns"
RESCUED_DATA = "_rescued_data"


def cast_or_reject(
    df: DataFrame, schema: StructType, max_lengths: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows cast to `schema`, and the rows that fail to cast, unchanged.

    In the valid rows, undeclared columns are dropped and strings are truncated to `max_lengths`.
    """
    is_rejected = reduce(or_, _cast_failure_flags(df, schema).values(), lit(False))
    truncated = {
        name: substring(name, 1, length) for name, length in max_lengths.items()
    }
    valid_df = (
        df.filter(~is_rejected).select(_cast_columns(df, schema)).withColumns(truncated)
    )
    return valid_df, df.filter(is_rejected)


def cast_or_rescue(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast every row to `schema` without losing data.

    Values that fail to cast become null. The originals are saved in the JSON object
    `_rescued_data`, along with non-null values of undeclared columns, and `rescued_columns` lists
    their column names. Both are null for rows that conform to the schema.
    """
    mismatch_flags = _cast_failure_flags(df, schema) | _extra_column_flags(df, schema)
    rescued_names = [
        when(mismatch_flags[name], name) for name in sorted(mismatch_flags)
    ]
    json_members = [
        when(mismatch_flags[name], _json_member(name))
        for name in sorted(mismatch_flags)
    ]
    has_mismatch = reduce(or_, mismatch_flags.values(), lit(False))
    rescued_json = concat(lit("{"), concat_ws(",", *json_members), lit("}"))
    return df.select(
        *_cast_columns(df, schema),
        when(has_mismatch, concat_ws(",", *rescued_names)).alias(RESCUED_COLUMNS),
        when(has_mismatch, rescued_json).alias(RESCUED_DATA),
    )


def count_schema_mismatches(
    df: DataFrame, schema: StructType, group_by: str
) -> DataFrame:
    """Count `unconvertible` and `undeclared` values per group and column, omitting zero counts."""
    flags_by_problem = {
        "unconvertible": _cast_failure_flags(df, schema),
        "undeclared": _extra_column_flags(df, schema),
    }
    counts = [
        struct(lit(name), lit(problem), count_if(is_mismatch), count("*"))
        for problem, mismatch_flags in flags_by_problem.items()
        for name, is_mismatch in mismatch_flags.items()
    ]
    counts_type = "array<struct<column_name:string,problem:string,misfits:bigint,row_count:bigint>>"
    return (
        df.groupBy(group_by)
        .agg(array(counts).cast(counts_type).alias("all"))
        .select(group_by, inline("all"))
        .filter(col("misfits") > 0)
    )


def _cast_columns(df: DataFrame, schema: StructType) -> list[Column]:
    """Return the columns cast to `schema`, with null for failed casts and missing columns."""
    columns = {target.name: lit(None).cast(target.dataType) for target in schema}
    columns |= {
        target.name: _cast_field(source, target)
        for source, target in _match_fields(df, schema)
    }
    return [column.alias(name) for name, column in columns.items()]


def _cast_failure_flags(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Map each column that needs a cast to a flag that is true where the cast fails."""
    return {
        source.name: _quoted_column(source.name).isNotNull()
        & _cast_field(source, target).isNull()
        for source, target in _match_fields(df, schema)
        if source.dataType != target.dataType
    }


def _extra_column_flags(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Map each undeclared column to a flag that is true where it is non-null."""
    declared_names = {name.lower() for name in schema.names}
    return {
        name: _quoted_column(name).isNotNull()
        for name in df.columns
        if name.lower() not in declared_names
    }


def _match_fields(
    df: DataFrame, schema: StructType
) -> list[tuple[StructField, StructField]]:
    source_fields = {field.name.lower(): field for field in df.schema}
    return [
        (source_fields[name], field)
        for field in schema
        if (name := field.name.lower()) in source_fields
    ]


def _cast_field(source: StructField, target: StructField) -> Column:
    return strict_cast(_quoted_column(source.name), source.dataType, target.dataType)


def _json_member(name: str) -> Column:
    """Serialize a column as the JSON member `"name":value`, preserving nested nulls."""
    json_object = to_json(struct(_quoted_column(name)), {"ignoreNullFields": "false"})
    return substring(json_object, 2, F.length(json_object) - 2)


def _quoted_column(name: str) -> Column:
    """Reference a column by its quoted name, since names in external feeds may contain dots."""
    return col("`" + name.replace("`", "``") + "`")
