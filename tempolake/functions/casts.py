"""Strict type casts that return null for malformed or lossy conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

# Accepted formats per target type. Spark's built-in cast would also accept "2025-1" or "7\n".
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?[0-9]+"),
    (DateType, _DATE_PATTERN),
    ((TimestampNTZType, TimestampType), _TIMESTAMP_PATTERN),
)


def strict_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` to `target_type`, returning null if it is malformed or the cast would be lossy.

    Strings may be padded with spaces. Integers must be in range, and dates must be valid.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        truncated = value.try_cast(target_type)
        return when(truncated == value, truncated)
    for types, pattern in _TYPE_PATTERNS:
        if isinstance(target_type, types):
            text = trim(value.cast(StringType()))
            return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(target_type))
    return value.try_cast(target_type)
