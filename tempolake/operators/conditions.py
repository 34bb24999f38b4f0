"""Inspect join conditions using Spark's analyzed logical plan."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_COMPARISON_OPERATORS = {
    "EqualTo": "=",
    "EqualNullSafe": "=",
    "LessThan": "<",
    "LessThanOrEqual": "<",
    "GreaterThan": ">",
    "GreaterThanOrEqual": ">",
}
_FLIPPED_OPERATORS = {"=": "=", "<": ">", ">": "<"}


@dataclass(frozen=True)
class JoinPredicates:
    """Predicates between left and right expressions that hold for every joined pair of rows.

    `keys` are (left, right) equi-join key pairs. `ranges` are (left, lower, upper) triples, where
    the left value lies between two bounds from the right side, each inclusive or exclusive.
    """

    keys: list[tuple[Column, Column]]
    ranges: list[tuple[Column, Column, Column]]


def extract_join_predicates(
    left: DataFrame, right: DataFrame, condition: Column
) -> JoinPredicates:
    """Extract the equality and range predicates from the conjuncts of a join condition."""
    join_plan = left.join(right, condition)._jdf.queryExecution().analyzed()

    def is_from_side(expression, side) -> bool:
        columns = expression.references()
        return not columns.isEmpty() and columns.subsetOf(side.outputSet())

    predicates = []
    for first, op, second in _extract_comparisons(join_plan.condition().get()):
        if is_from_side(first, join_plan.left()) and is_from_side(
            second, join_plan.right()
        ):
            predicates.append((first.sql(), op, expr(second.sql())))
        elif is_from_side(second, join_plan.left()) and is_from_side(
            first, join_plan.right()
        ):
            predicates.append((second.sql(), _FLIPPED_OPERATORS[op], expr(first.sql())))
    lower_bounds = {value: bound for value, op, bound in predicates if op == ">"}
    upper_bounds = {value: bound for value, op, bound in predicates if op == "<"}
    return JoinPredicates(
        keys=[(expr(value), other) for value, op, other in predicates if op == "="],
        ranges=[
            (expr(value), lower_bounds[value], upper_bounds[value])
            for value in lower_bounds
            if value in upper_bounds
        ],
    )


def references_only(
    input_df: DataFrame, left: DataFrame, right: DataFrame, condition: Column
) -> bool:
    """Return whether all left-side columns in `condition` come from the upstream `input_df`."""
    join_plan = left.join(right, condition)._jdf.queryExecution().analyzed()
    left_references = (
        join_plan.condition().get().references().intersect(join_plan.left().outputSet())
    )
    return left_references.subsetOf(
        input_df._jdf.queryExecution().analyzed().outputSet()
    )


def _extract_comparisons(expression) -> Iterator[tuple]:
    node_name = expression.nodeName()
    if node_name == "And":
        yield from _extract_comparisons(expression.left())
        yield from _extract_comparisons(expression.right())
    elif node_name == "Between":
        yield expression.input(), ">", expression.lower()
        yield expression.input(), "<", expression.upper()
    elif node_name in _COMPARISON_OPERATORS:
        yield expression.left(), _COMPARISON_OPERATORS[node_name], expression.right()
