"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, rand, randn, when

from tempolake.analytics import queries, sketches
from tempolake.model import PLAYS
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame
from tests.helpers import fetch_records

ACTIVE_USERS_SQL = """
    SELECT period, date_trunc(period, stream_timestamp)::DATE AS period_start, subscription_type,
        count(*) AS plays, count(DISTINCT user_id) AS users
    FROM fact_stream
    JOIN (SELECT DISTINCT ON (user_id) * FROM dim_user ORDER BY load_no) USING (user_id)
    JOIN (SELECT unnest(['day', 'week', 'month']) AS period) ON stream_timestamp IS NOT NULL
    GROUP BY ALL"""
DURATIONS_SQL = """
    SELECT date_trunc('week', stream_timestamp)::DATE AS week_start, device_type,
        list_sort(list(listen_duration)) AS durations
    FROM fact_stream WHERE stream_timestamp IS NOT NULL AND listen_duration IS NOT NULL
    GROUP BY ALL"""
TRACK_SHARES_SQL = """
    SELECT date_trunc('week', stream_timestamp)::DATE AS week_start, track_id,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM fact_stream WHERE stream_timestamp IS NOT NULL AND track_id IS NOT NULL
    GROUP BY 1, 2"""
AUDIENCES_SQL = """
    WITH audiences AS (
        SELECT genre, list(DISTINCT user_id) AS users
        FROM fact_stream
        JOIN (SELECT DISTINCT ON (track_id) * FROM dim_track WHERE updated_at IS NOT NULL
            ORDER BY updated_at DESC, load_no DESC) USING (track_id)
        JOIN (SELECT DISTINCT ON (artist_id) * FROM dim_artist WHERE updated_at IS NOT NULL
            ORDER BY updated_at DESC, load_no DESC) USING (artist_id)
        WHERE user_id IS NOT NULL
        GROUP BY genre
    )
    SELECT a.genre AS genre_a, b.genre AS genre_b, a.users AS a, b.users AS b
    FROM audiences a JOIN audiences b ON a.genre < b.genre"""


@pytest.fixture(scope="module")
def plays(spark, folders):
    """Return the "odd" dataset's plays plus synthetic ones with long-tail tracks and durations."""
    synthetic_df = spark.range(0, 150_000, numPartitions=6).select(
        (rand(1) * 200_000).cast("long").alias("user_id"),
        F.pow(50_000, rand(2)).cast("long").alias("track_id"),
        exp(randn(3) + 5).cast("int").alias("listen_duration"),
        expr("TIMESTAMP_NTZ '2025-12-27' + make_dt_interval(0, 0, 0, id * 5)").alias(
            "stream_timestamp"
        ),
    )
    return (
        Dataset(spark, folders["odd"])
        .read(PLAYS)
        .unionByName(synthetic_df, allowMissingColumns=True)
    )


@pytest.fixture(scope="module")
def rows(plays):
    return plays.toArrow().to_pylist()


def monday(row):
    day = row["stream_timestamp"].date()
    return day - timedelta(day.weekday())


def drop_null_rows(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def test_active_users_from_daily_sketches(plays, rows):
    users_df = plays.select("user_id", when(col("user_id") > 5, "Plus")).distinct()
    exact = defaultdict(list)
    for row in drop_null_rows(rows, "stream_timestamp", "user_id"):
        day = row["stream_timestamp"].date()
        subscription = "Plus" if row["user_id"] > 5 else None
        for period in {
            "day": day,
            "week": monday(row),
            "month": day.replace(day=1),
        }.items():
            exact[*period, subscription].append(row["user_id"])

    daily_sketches_df = sketches.build_daily_user_sketches(
        plays, users_df.toDF("user_id", "subscription_type")
    )
    estimates = sketches.estimate_active_users_by_period(daily_sketches_df).collect()
    assert Counter(row[:3] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        assert row.total_streams == len(exact[row[:3]])
        assert row.active_users == pytest.approx(len(set(exact[row[:3]])), rel=0.04)


def test_quantiles_are_within_rank_error(plays, rows):
    exact = defaultdict(list)
    for row in drop_null_rows(rows, "stream_timestamp", "listen_duration"):
        exact[monday(row), row["device_type"]].append(row["listen_duration"])

    estimates = sketches.estimate_listen_quantiles(plays).collect()
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for row in estimates:
        values = sorted(exact[row[:2]])
        assert row.total_streams == len(values)
        for column, quantile in sketches.QUANTILES.items():
            assert row[column] in values
            assert (
                bisect_right(values, row[column])
                >= (quantile - 0.001) * len(values) - 1
            )
            assert (
                bisect_left(values, row[column]) <= (quantile + 0.001) * len(values) + 1
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_tracks(plays, rows):
    valid_rows = drop_null_rows(rows, "stream_timestamp", "track_id")
    weekly_totals = Counter(map(monday, valid_rows))
    exact = Counter((monday(row), row["track_id"]) for row in valid_rows)

    heavy_hitters = {
        row[:2]: row for row in sketches.find_heavy_hitter_tracks(plays).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * weekly_totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.week_streams == weekly_totals[row.week_start]
        assert exact[key] >= 0.0025 * row.week_streams
        assert abs(row.est_streams - exact[key]) <= 0.00125 * row.week_streams


def test_genre_overlap(spark, plays, rows):
    genres = {1: "", 2: "Pop", 3: "Pop", 4: "pop", 5: None, 46: "Émo", -(2**63): "rare"}
    audiences = defaultdict(set)
    for row in drop_null_rows(rows, "user_id"):
        audiences[genres.get(row["track_id"])].add(row["user_id"])
    del audiences[None]

    genres_df = literal_frame(spark, genres.items(), "track_id BIGINT, genre STRING")
    estimates = sorted(sketches.estimate_genre_overlap(plays, genres_df).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for genre_a, genre_b, est_union, est_intersection in estimates:
        union_size = len(audiences[genre_a] | audiences[genre_b])
        assert abs(est_union - union_size) <= 0.05 * union_size
        assert (
            abs(est_intersection - len(audiences[genre_a] & audiences[genre_b]))
            <= 0.05 * union_size
        )


def test_approx_queries_are_within_error_bounds_on_sample_data(spark, folders):
    data_dir = folders["medium"]

    def pair_with_exact(query, keys, sql):
        exact = {
            tuple(row[key] for key in keys): row for row in fetch_records(data_dir, sql)
        }
        estimates = {
            tuple(row[key] for key in keys): row
            for row in query(spark, data_dir).collect()
        }
        assert estimates and estimates.keys() <= exact.keys()
        return [(estimates.get(key), row) for key, row in exact.items()]

    keys = ["period", "period_start", "subscription_type"]
    for estimate, exact in pair_with_exact(
        queries.approx_active_users, keys, ACTIVE_USERS_SQL
    ):
        assert estimate.total_streams == exact["plays"]
        assert estimate.active_users == pytest.approx(exact["users"], rel=0.05, abs=2)

    keys = ["week_start", "device_type"]
    for estimate, exact in pair_with_exact(
        queries.approx_listen_quantiles, keys, DURATIONS_SQL
    ):
        values = exact["durations"]
        for column, quantile in sketches.QUANTILES.items():
            assert (
                bisect_right(values, estimate[column])
                >= (quantile - 0.005) * len(values) - 1
            )
            assert (
                bisect_left(values, estimate[column])
                <= (quantile + 0.005) * len(values) + 1
            )

    for estimate, exact in pair_with_exact(
        queries.approx_heavy_tracks, ["week_start", "track_id"], TRACK_SHARES_SQL
    ):
        assert exact["share"] >= 0.0025 if estimate else exact["share"] < 0.005
        assert (
            not estimate
            or abs(estimate.est_streams / estimate.week_streams - exact["share"])
            <= 0.0025
        )

    for estimate, exact in pair_with_exact(
        queries.approx_genre_overlap, ["genre_a", "genre_b"], AUDIENCES_SQL
    ):
        union = set(exact["a"]) | set(exact["b"])
        intersection = set(exact["a"]) & set(exact["b"])
        assert estimate[2:] == pytest.approx(
            (len(union), len(intersection)), abs=max(3, 0.1 * len(union))
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_users,
        queries.approx_listen_quantiles,
        queries.approx_heavy_tracks,
        queries.approx_genre_overlap,
    ],
)
def test_approx_queries_are_empty_only_for_empty_input(spark, folders, query):
    assert query(spark, folders["odd"]).collect()
    assert not query(spark, folders["empty"]).collect()
