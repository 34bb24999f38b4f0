"""Subscription plan metrics derived from user change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
)

from tempolake.functions.calendar import month_start
from tempolake.model import USERS
from tempolake.operators.scd import END_AT, START_AT, with_previous_version

_PLAN_COLUMN = "subscription_type"


def count_plan_transitions(user_changes: DataFrame) -> DataFrame:
    """Count monthly transitions and distinct users for each `from_plan`, `to_plan` pair."""
    old_plan = col("previous")[_PLAN_COLUMN]
    new_plan = col(_PLAN_COLUMN)
    return (
        with_previous_version(user_changes, USERS.changes, [_PLAN_COLUMN])
        .filter(~old_plan.eqNullSafe(new_plan))
        .groupBy(
            month_start("updated_at").alias("month_start"),
            old_plan.alias("from_plan"),
            new_plan.alias("to_plan"),
        )
        .agg(count("*").alias("transitions"), count_distinct("user_id").alias("users"))
    )


def count_daily_subscribers(user_history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count active subscriptions per plan on every `calendar_date`.

    Each subscription contributes +1 when it starts and -1 when it ends, and the counts are running
    sums of these deltas. The cost is O(versions + days) rather than O(versions * days).
    """
    plan_window = Window.partitionBy(_PLAN_COLUMN).orderBy("day")
    date_bounds = calendar.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    first_day, last_day = (lit(day).cast("date") for day in date_bounds)
    intervals = _compute_daily_deltas(user_history).select(
        _PLAN_COLUMN,
        F.sum("step").over(plan_window).alias("subscribers"),
        greatest("day", first_day).alias("since"),
        least(date_sub(lead("day").over(plan_window), 1), last_day).alias("until"),
    )
    daily_counts = intervals.filter(
        (col("subscribers") > 0) & (col("since") <= col("until"))
    ).select(
        explode(sequence("since", "until")).alias("calendar_date"),
        _PLAN_COLUMN,
        "subscribers",
    )
    return daily_counts.join(
        calendar.select("calendar_date").distinct(), "calendar_date"
    )


def _compute_daily_deltas(user_history: DataFrame) -> DataFrame:
    """Compute the net change in each plan's subscribers at the start of each `day`."""
    valid_from = greatest(to_date(START_AT), "start_date")
    valid_to = least(to_date(END_AT), date_add("end_date", 1))
    deltas = [
        struct(day.alias("day"), lit(delta).alias("step"))
        for day, delta in ((valid_from, 1), (valid_to, -1))
    ]
    return (
        user_history.filter(
            col("start_date").isNotNull()
            & (valid_to.isNull() | (valid_from < valid_to))
        )
        .select(_PLAN_COLUMN, inline(array(deltas)))
        .filter(col("day").isNotNull())
        .groupBy(_PLAN_COLUMN, "day")
        .agg(F.sum("step").alias("step"))
    )
