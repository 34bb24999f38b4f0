"""User engagement and retention metrics.

Window functions here only run over rows already aggregated by day or week, so window partition
size is bounded by the date range rather than the number of plays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from tempolake.functions.calendar import week_start
from tempolake.functions.listening import duration_flag
from tempolake.operators.joins import lookup
from tempolake.scratch import materialize

# Trailing window lengths for active user counts, in days.
ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def compute_rolling_active_users(plays: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users and stickiness for each day with plays.

    On any date, only a user's most recent active day counts. This turns distinct counts into sums
    and allows active days to be aggregated before they are exploded over the following dates.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    span_counts = (
        _drop_null_users(plays)
        .select("user_id", to_date("stream_timestamp").alias("day"))
        .distinct()
        .select(
            "day",
            least(datediff(next_active_day, "day"), lit(max_window_days)).alias(
                "days_as_latest"
            ),
        )
        .groupBy("day", "days_as_latest")
        .count()
    )
    active_user_aggs = [
        F.sum(when(col("age") < days, col("count"))).alias(f"active_{days}d")
        for days in ACTIVITY_WINDOW_DAYS
    ]
    return (
        span_counts.withColumn(
            "age", explode(sequence(lit(0), col("days_as_latest") - 1))
        )
        .groupBy(date_add("day", col("age")).alias("play_date"))
        .agg(*active_user_aggs)
        .filter(col("active_1d").isNotNull())
        .withColumn("stickiness", col("active_1d") / col(f"active_{max_window_days}d"))
    )


def compute_weekly_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first play."""
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        _get_active_user_weeks(plays)
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        # Every member is active in the cohort's first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_growth_accounting(plays: DataFrame) -> DataFrame:
    """Split weekly active users into new, retained and returning, and count churned users.

    A week with no plays still gets a row if users churned. Output ends at the data's last week.
    """
    previous_active_week = lag("week").over(
        Window.partitionBy("user_id").orderBy("week")
    )
    gap_days = col("gap")
    weekly_counts = (
        _get_active_user_weeks(plays)
        .withColumn("gap", datediff("week", previous_active_week))
        .groupBy(col("week").alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == 7).alias("retained_users"),
            count_if(gap_days > 7).alias("returning_users"),
        )
        .transform(materialize)
    )
    (final_week,) = weekly_counts.agg(F.max("week_start")).first()
    previous_counts = weekly_counts.filter(col("week_start") < final_week).select(
        date_add("week_start", 7).alias("week_start"),
        col("active_users").alias("last_week"),
    )
    churned_users = col("last_week") - col("retained_users")
    joined = weekly_counts.join(previous_counts, "week_start", "full").fillna(0)
    return joined.select(*weekly_counts.columns, churned_users.alias("lost_users"))


def summarize_listeners(plays: DataFrame) -> DataFrame:
    """Compute each listener's totals, distinct tracks, active days and top track in one pass."""
    per_track_or_day = (
        _drop_null_users(plays)
        .withColumn("day", to_date("stream_timestamp"))
        .groupingSets(
            [["user_id", "track_id"], ["user_id", "day"]], "user_id", "track_id", "day"
        )
        .agg(
            count("*").alias("streams"),
            F.sum("listen_duration").alias("seconds"),
            F.min("stream_timestamp").alias("first_play"),
            F.max("stream_timestamp").alias("last_play"),
        )
    )
    is_day = col("day").isNotNull()
    is_track = col("track_id").isNotNull()
    track_sort_key = when(is_track, struct(-col("streams"), "track_id"))
    return per_track_or_day.groupBy("user_id").agg(
        F.sum(when(is_day, col("streams"))).alias("total_streams"),
        F.sum(when(is_day, col("seconds"))).alias("total_listen_duration"),
        count("track_id").alias("distinct_tracks"),
        count("day").alias("active_days"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        min_by("track_id", track_sort_key).alias("top_track_id"),
    )


def compute_completion_rates(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute completion rates by track length (short, medium or long) and device."""
    listen_duration = col("listen_duration")
    track_duration = col("duration_sec")
    valid_tracks = tracks.filter(track_duration > 0).select("track_id", "duration_sec")
    return (
        lookup(plays.filter(listen_duration >= 0), valid_tracks, "track_id")
        .groupBy(duration_flag(track_duration).alias("durationFlag"), "device_type")
        .agg(
            count("*").alias("plays"),
            count_if(listen_duration >= track_duration).alias("completed"),
            avg(least(listen_duration / track_duration, lit(1.0))).alias(
                "avg_completion"
            ),
        )
    )


def build_dashboard_cube(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate users, plays and listening time by country, plan and device, with all subtotals.

    A user has one country and one plan, so exact user counts are additive across both dimensions.
    Only the device subtotal has to be computed per user.
    """
    sum_aggs = [
        F.sum(name).alias(name) for name in ("total_streams", "total_listen_duration")
    ]
    per_user = (
        plays.groupBy("user_id", "device_type")
        .agg(
            count("*").alias("total_streams"),
            F.sum("listen_duration").alias("total_listen_duration"),
        )
        .groupingSets(
            [["user_id", "device_type"], ["user_id"]], "user_id", "device_type"
        )
        .agg(_is_subtotal("device_type").alias("all_devices"), *sum_aggs)
    )
    user_cols = ["country", "subscription_type"]
    device_cols = ["device_type", "all_devices"]
    grouping_sets = [
        cols + device_cols for cols in (user_cols, user_cols[:1], user_cols[1:], [])
    ]
    return (
        per_user.join(users.select("user_id", *user_cols), "user_id")
        .groupingSets(grouping_sets, *user_cols, *device_cols)
        .agg(
            _is_subtotal("country").alias("all_countries"),
            _is_subtotal("subscription_type").alias("all_plans"),
            count("*").alias("active_users"),
            *sum_aggs,
        )
        .select(
            *user_cols,
            "device_type",
            "all_countries",
            "all_plans",
            "all_devices",
            "active_users",
            "total_streams",
            "total_listen_duration",
        )
    )


def _get_active_user_weeks(plays: DataFrame) -> DataFrame:
    week = week_start("stream_timestamp").alias("week")
    return _drop_null_users(plays).select("user_id", week).distinct()


def _is_subtotal(column: str) -> Column:
    return grouping(column) == 1


def _drop_null_users(plays: DataFrame) -> DataFrame:
    return plays.filter(col("user_id").isNotNull())
