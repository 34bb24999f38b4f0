"""Forecast daily plays per device as a weekly level multiplied by a weekday profile.

Both components are medians across weeks, so the forecast is robust to a one-off outage or spike.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lit,
    median,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from tempolake.operators.joins import null_safe_join
from tempolake.scratch import materialize

# Half-life of the exponential decay applied to each week's weight in a device's level.
HALF_LIFE_WEEKS = 3


def forecast_daily_plays(
    plays: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual plays for `horizon_days` days starting at `cutoff`.

    Covers each device type seen before the cutoff.
    """
    daily_plays = materialize(
        plays.groupBy(
            to_date("stream_timestamp").alias("play_date"), "device_type"
        ).agg(count("*").alias("streams"))
    )
    days_back = datediff(lit(cutoff), "play_date")
    history = daily_plays.filter(days_back > 0).withColumns(
        {
            "days_back": days_back,
            "weeks_back": ceil(days_back / 7),
            "weekday": weekday("play_date"),
        }
    )
    profile = _compute_weekday_profile(history)
    dates = [cutoff + timedelta(offset) for offset in range(horizon_days)]
    forecasts = [
        struct(
            lit(day).alias("play_date"),
            (col("level") * profile[day.weekday()]).alias("forecast_streams"),
        )
        for day in dates
    ]
    predicted = _compute_weekly_levels(history).select(
        "device_type", inline(array(forecasts))
    )
    return null_safe_join(
        predicted, daily_plays, ["play_date", "device_type"], "left"
    ).select(
        "play_date",
        "device_type",
        coalesce("streams", lit(0)).alias("actual_streams"),
        "forecast_streams",
    )


def _compute_weekly_levels(history: DataFrame) -> DataFrame:
    """Compute each device's recency-weighted median weekly plays over full weeks since first seen.

    Window partitions have one row per week, so their size is bounded by the length of the history.
    """
    num_weeks = greatest(floor(F.max("days_back") / 7), lit(1))
    weeks = history.groupBy("device_type").agg(
        sequence(lit(1), num_weeks).alias("weeks_back")
    )
    weeks = weeks.withColumn("weeks_back", explode("weeks_back"))
    weekly_totals = history.groupBy(weeks.columns).agg(
        F.sum("streams").alias("streams")
    )

    weight = F.pow(0.5, col("weeks_back") / HALF_LIFE_WEEKS)
    window = Window.partitionBy("device_type")
    cumulative_share = F.sum(weight).over(window.orderBy("streams")) / F.sum(
        weight
    ).over(window)
    return (
        null_safe_join(weeks, weekly_totals, weeks.columns, "left")
        .fillna({"streams": 0})
        .withColumn("at_or_below", cumulative_share)
        .filter(col("at_or_below") >= 0.5)
        .groupBy("device_type")
        .agg(F.min("streams").cast("double").alias("level"))
    )


def _compute_weekday_profile(history: DataFrame) -> list[float]:
    """Compute each weekday's share of weekly plays across all devices, starting with Monday."""
    shares = [
        F.sum(when(col("weekday") == day, col("streams")).otherwise(0))
        / F.sum("streams")
        for day in range(7)
    ]
    weekly_shares = history.groupBy("weeks_back").agg(array(shares).alias("shares"))
    medians = weekly_shares.agg(
        *(median(col("shares")[day]) for day in range(7))
    ).first()
    total = sum(share or 0 for share in medians)
    return [share / total if total else 1 / 7 for share in medians]
