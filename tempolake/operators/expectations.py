"""Data quality rules, defined as named SQL conditions.

A row meets a rule only if the condition is true, so a null result counts as a failure.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, nullif, when

Rules = Mapping[str, str]


def meets(condition: str) -> Column:
    """Return a non-null boolean column indicating whether a row meets the condition."""
    return coalesce(expr(condition), lit(False))


def meets_all(rules: Rules) -> Column:
    """Return a non-null boolean column indicating whether a row meets every rule."""
    return reduce(and_, map(meets, rules.values()), lit(True))


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop rows that fail any rule."""
    return df.filter(meets_all(rules))


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of a row's failed rules, in order, or null if none fail."""
    names = [when(~meets(condition), name) for name, condition in rules.items()]
    return nullif(concat_ws(",", *names), lit(""))
