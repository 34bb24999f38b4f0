"""The four core listening KPIs.

Inputs are not deduplicated. Duplicate user rows fan out that user's plays, as in a regular join.
To avoid double counting, pass one row per user and read plays from the upserted fact table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, to_date

from tempolake.functions.calendar import start_of_day, year_and_week
from tempolake.operators.joins import lookup
from tempolake.operators.ranking import top_k_per_group
from tempolake.operators.scd import END_AT, START_AT, join_as_of

CHART_SIZE = 5
CHART_DAYS = 28
WEEK_AND_PLAN = ("year", "week", "subscription_type")


def aggregate_weekly_activity(
    plays: DataFrame, *attributes: str, iso_year: bool = False
) -> DataFrame:
    """Aggregate play count (`streams`) and listening time (`seconds`) per user and week.

    Aggregating before the user join reduces skew: even the busiest account has one row per week.
    """
    return plays.groupBy(
        "user_id", *year_and_week("stream_timestamp", iso_year), *attributes
    ).agg(count("*").alias("streams"), F.sum("listen_duration").alias("seconds"))


def weekly_kpis(
    plays: DataFrame, users: DataFrame, iso_year: bool = False
) -> DataFrame:
    """Compute active users, plays and listening time per week and subscription plan."""
    activity = aggregate_weekly_activity(plays, iso_year=iso_year)
    activity_with_plan = activity.join(_counted(users, "subscription_type"), "user_id")
    weighted_measures = {
        name: col(name) * col("user_rows") for name in ("streams", "seconds")
    }
    return _aggregate_by_week_and_plan(
        activity_with_plan.withColumns(weighted_measures)
    )


def compute_point_in_time_kpis(plays: DataFrame, user_history: DataFrame) -> DataFrame:
    """Compute weekly KPIs by ISO year, attributing each play to the user's plan at play time."""
    plans = user_history.select("user_id", "subscription_type", START_AT, END_AT)
    plays_with_plan = join_as_of(plays, plans, "user_id", "stream_timestamp", "inner")
    activity = aggregate_weekly_activity(
        plays_with_plan, "subscription_type", iso_year=True
    )
    return _aggregate_by_week_and_plan(activity).withColumnRenamed("year", "iso_year")


def top_tracks_by_country(
    plays: DataFrame, users: DataFrame, size: int = CHART_SIZE
) -> DataFrame:
    """Return the most played tracks for each user country."""
    counts = (
        lookup(
            plays.select("user_id", "track_id"), _counted(users, "country"), "user_id"
        )
        .groupBy("country", "track_id")
        .agg(F.sum("user_rows").alias("total_streams"))
    )
    return chart(counts, ["country"], size=size)


def top_tracks_by_week(
    plays: DataFrame, days: int = CHART_DAYS, size: int = CHART_SIZE
) -> DataFrame:
    """Return the most played tracks per week over the last `days` days of data."""
    counts = (
        filter_trailing_days(plays, "stream_timestamp", days)
        .groupBy(*year_and_week("stream_timestamp"), "track_id")
        .agg(count("*").alias("total_streams"))
    )
    return chart(counts, ["year", "week"], size=size)


def mean_listen_by_device(plays: DataFrame) -> DataFrame:
    """Compute the average listening time per device type."""
    return plays.groupBy("device_type").agg(
        avg("listen_duration").alias("avg_listen_duration")
    )


def chart(
    counts: DataFrame,
    group_columns: list[str],
    id_column: str = "track_id",
    size: int = CHART_SIZE,
) -> DataFrame:
    """Return the top `size` rows per group by `total_streams`, breaking ties by lowest ID."""
    return top_k_per_group(
        counts, group_columns, [desc("total_streams"), id_column], size
    )


def filter_trailing_days(df: DataFrame, time_column: str, days: int) -> DataFrame:
    """Keep rows at or after midnight `days` days before the latest date in the data.

    The window is anchored to event time, not wall-clock time, so replays and backfills match.
    """
    max_date = df.agg(to_date(F.max(time_column))).first()[0]
    if max_date is None:
        return df.limit(0)
    return df.filter(col(time_column) >= start_of_day(lit(max_date - timedelta(days))))


def _counted(users: DataFrame, attribute: str) -> DataFrame:
    """Count rows per user and attribute value as `user_rows`."""
    return users.groupBy("user_id", attribute).agg(count("*").alias("user_rows"))


def _aggregate_by_week_and_plan(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*WEEK_AND_PLAN).agg(
        count("*").alias("weekly_active_users"),
        F.sum("streams").alias("total_streams"),
        F.sum("seconds").alias("total_listen_duration"),
    )
