"""Approximate aggregations using fixed-size, mergeable sketches built before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
)

from tempolake.functions.calendar import month_start, week_start
from tempolake.operators.joins import lookup
from tempolake.scratch import materialize

# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
HLL_LOG_BUCKETS = 14
# 2**13 theta sketch entries give a standard error of about 1.1% of the union.
THETA_LOG_ENTRIES = 13
SKETCHES_PER_BLOCK = 100
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_user_sketches(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog sketch of listeners for each day and plan."""
    return (
        lookup(
            _drop_null_timestamps(plays),
            users.select("user_id", "subscription_type"),
            "user_id",
        )
        .groupBy(to_date("stream_timestamp").alias("play_date"), "subscription_type")
        .agg(
            count("*").alias("total_streams"),
            hll_sketch_agg("user_id", HLL_LOG_BUCKETS).alias("listeners"),
        )
    )


def estimate_active_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to plays and estimated active users per plan by day, week and month."""
    day = col("play_date")
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in {
            "day": day,
            "week": week_start(day),
            "month": month_start(day),
        }.items()
    ]
    return (
        daily_sketches.select("*", inline(array(periods)))
        .groupBy("period", "period_start", "subscription_type")
        .agg(
            F.sum("total_streams").alias("total_streams"),
            hll_sketch_estimate(hll_union_agg("listeners")).alias("active_users"),
        )
    )


def estimate_listen_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of listening time per week and device."""
    estimates = percentile_approx(
        "listen_duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _drop_null_timestamps(plays)
        .filter(col("listen_duration").isNotNull())
        .groupBy(week_start("stream_timestamp").alias("week_start"), "device_type")
        .agg(
            count("*").alias("total_streams"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all tracks with at least `min_share` of a week's plays, and none below half of that.

    A frequent-items sketch that tracks k items overcounts by less than 3/k of its input. It is
    sized to keep the error within `min_share` / 4, and the cutoff is midway between the two bounds.
    """
    max_items = lit(int(12 / min_share))
    sketch = call_function("approx_top_k", col("track_id"), max_items, max_items)
    return (
        _drop_null_timestamps(plays)
        .filter(col("track_id").isNotNull())
        .groupBy(week_start("stream_timestamp").alias("week_start"))
        .agg(sketch.alias("frequent"), count("*").alias("week_streams"))
        .select(
            "week_start",
            inline("frequent").alias("track_id", "est_streams"),
            "week_streams",
        )
        .filter(col("est_streams") >= 0.75 * min_share * col("week_streams"))
    )


def estimate_genre_overlap(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres.

    Each genre's audience is aggregated into one theta sketch, avoiding a self-join on listeners.
    All genre pairs are generated with a blocked cross join, which shuffles each sketch once per
    block rather than once per pair.
    """
    genre_sketches = materialize(
        lookup(plays.filter(col("user_id").isNotNull()), genres.dropna(), "track_id")
        .groupBy("genre")
        .agg(theta_sketch_agg("user_id", THETA_LOG_ENTRIES).alias("audience"))
    )
    num_blocks = genre_sketches.count() // SKETCHES_PER_BLOCK + 1
    block_id = pmod(F.hash("genre"), lit(num_blocks))
    all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
    left = genre_sketches.select("*", block_id, all_blocks).toDF(
        "genre_a", "a", "row", "column"
    )
    right = genre_sketches.select("*", all_blocks, block_id).toDF(
        "genre_b", "b", "row", "column"
    )
    pairs = left.join(right, ["row", "column"]).filter(col("genre_a") < col("genre_b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_LOG_ENTRIES))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "genre_a",
        "genre_b",
        union_size.alias("either_listeners"),
        least(intersection_size, union_size).alias("shared_listeners"),
    )


def _drop_null_timestamps(plays: DataFrame) -> DataFrame:
    return plays.filter(col("stream_timestamp").isNotNull())
