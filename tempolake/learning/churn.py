"""Listener churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from tempolake.functions.calendar import SECONDS_PER_DAY, start_of_day
from tempolake.learning.logistic import fit_logistic, get_label_window
from tempolake.model import USERS
from tempolake.operators.scd import current_rows
from tempolake.scratch import materialize

HORIZON = timedelta(days=28)

# Smoothing added to the observation period, so a single active day doesn't imply daily activity.
_HABIT_PRIOR_DAYS = 7
_FEATURES = ("silence", "overdue", "recent_days", "habit", "has_end_date")


def score_churn(plays: DataFrame, user_changes: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn probability and `churned` label of each listener active before `cutoff`.

    Churn means no plays on or after `cutoff`. The model is trained one horizon earlier, so all
    labels are known before the cutoff. If the history is shorter than two horizons, its second
    half is used as the horizon.
    """
    daily_activity = materialize(
        plays.filter(col("user_id").isNotNull())
        .groupBy("user_id", to_date("stream_timestamp").alias("day"))
        .agg(F.max("stream_timestamp").alias("last_play"))
    )
    history = daily_activity.filter(col("day") < cutoff)
    horizon = get_label_window(history, cutoff, HORIZON)
    train_df = _build_listener_features(
        history, user_changes, cutoff - horizon, horizon
    )
    model = fit_logistic(train_df, "churned", _FEATURES)
    listeners = _build_listener_features(daily_activity, user_changes, cutoff, horizon)
    return listeners.select("user_id", "churned", model.probability().alias("score"))


def _build_listener_features(
    daily_activity: DataFrame, user_changes: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build the features and churn label for each listener active before `cutoff`."""
    day = col("day")
    cutoff_ts = start_of_day(lit(cutoff))
    before_cutoff = day < cutoff
    listeners = (
        daily_activity.groupBy("user_id")
        .agg(
            bool_and(before_cutoff).alias("churned"),
            count_if(before_cutoff).alias("days"),
            count_if(before_cutoff & (day >= cutoff - horizon)).alias(
                "days_in_horizon"
            ),
            datediff(lit(cutoff), F.min(day)).alias("tenure"),
            F.max(when(before_cutoff, col("last_play"))).alias("last_play"),
        )
        .filter(col("days") > 0)
    )
    accounts = current_rows(
        user_changes.filter(col("updated_at") < cutoff_ts), USERS.changes
    )

    active_days = col("days")
    observed_days = col("tenure") + _HABIT_PRIOR_DAYS
    recency_days = (cutoff_ts - col("last_play")).cast("long") / SECONDS_PER_DAY
    avg_gap_days = (observed_days - recency_days) / active_days
    return listeners.join(
        accounts.select("user_id", "end_date"), "user_id", "left"
    ).select(
        "user_id",
        "churned",
        log1p(recency_days).alias("silence"),
        log1p(recency_days / avg_gap_days).alias("overdue"),
        log1p("days_in_horizon").alias("recent_days"),
        log(active_days / observed_days).alias("habit"),
        col("end_date").isNotNull().cast("double").alias("has_end_date"),
    )
