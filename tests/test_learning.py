"""Compare each model with a simple baseline on holdout plays, and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date, when

from tempolake.learning import churn, forecast, queries, recommendations, skips
from tempolake.learning.logistic import NothingToLearn, fit_logistic
from tempolake.model import USERS
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame
from tests.helpers import at, as_multiset, fetch_latest_plays


@pytest.fixture(scope="module")
def plays(folders):
    return fetch_latest_plays(folders["medium"])


def get_play_date(play):
    return play["stream_timestamp"].date()


def split(plays, holdout_days, *required_cols):
    cutoff = get_play_date(plays[-1]) - timedelta(holdout_days)
    valid_plays = [
        play for play in plays if all(play[name] is not None for name in required_cols)
    ]
    return [p for p in valid_plays if get_play_date(p) < cutoff], [
        p for p in valid_plays if get_play_date(p) >= cutoff
    ]


def group_by_user(plays, value_fn):
    values_by_user = defaultdict(list)
    for play in plays:
        values_by_user[play["user_id"]].append(value_fn(play))
    return values_by_user


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_recommendations_outperform_popularity_baseline(spark, folders, plays):
    train, holdout = split(plays, 14, "user_id", "track_id")
    train_tracks, holdout_tracks = (
        group_by_user(subset, lambda p: p["track_id"]) for subset in (train, holdout)
    )
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in set(tracks)
    )
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = {
        user: list(
            islice(
                (track for track in popular_tracks if track not in train_tracks[user]),
                10,
            )
        )
        for user in train_tracks
    }

    rows = queries.track_recommendations(spark, folders["medium"]).collect()
    recommended = group_by_user(rows, lambda row: row.track_id)
    assert recommended.keys() == train_tracks.keys()
    assert all(
        len(set(tracks) - set(train_tracks[user])) == 10
        for user, tracks in recommended.items()
    )

    def count_hits(tracks_by_user):
        return sum(
            bool(set(tracks) & set(holdout_tracks[user]))
            for user, tracks in tracks_by_user.items()
        )

    assert count_hits(recommended) > 1.2 * count_hits(baseline)


@pytest.mark.parametrize(
    "tables, first_depth", [("small", 32), ("small", 1), ("odd", 1)]
)
def test_recommendations_match_brute_force_scoring(
    spark, folders, monkeypatch, tables, first_depth
):
    monkeypatch.setattr(recommendations, "FIRST_DEPTH", first_depth)
    all_plays = fetch_latest_plays(folders[tables])
    cutoff = get_play_date(all_plays[-1]) - timedelta(14)
    plays_by_user = group_by_user(
        split(all_plays, 14, "user_id", "track_id")[0], lambda play: play
    )
    decayed_popularity = Counter()
    transition_counts = defaultdict(Counter)
    for user_plays in plays_by_user.values():
        for track, day in {
            play["track_id"]: get_play_date(play) for play in user_plays
        }.items():
            decayed_popularity[track] += 0.5 ** (
                (cutoff - day).days / recommendations.HALF_LIFE_DAYS
            )
        for prev, curr in pairwise(user_plays):
            is_same_session = curr["stream_timestamp"] - prev[
                "stream_timestamp"
            ] <= timedelta(minutes=30)
            if is_same_session and prev["track_id"] != curr["track_id"]:
                transition_counts[prev["track_id"]][curr["track_id"]] += 1

    expected = {}
    for user, user_plays in plays_by_user.items():
        scores = {
            track: value / decayed_popularity.total()
            for track, value in decayed_popularity.items()
        }
        for successors in (transition_counts[play["track_id"]] for play in user_plays):
            for track, count in successors.items():
                smoothed_total = successors.total() + recommendations.PRIOR_TRANSITIONS
                scores[track] += (
                    (count - recommendations.COUNT_DISCOUNT)
                    / smoothed_total
                    / len(user_plays)
                )
        unplayed_tracks = scores.keys() - {play["track_id"] for play in user_plays}
        top_scores = sorted((scores[track] for track in unplayed_tracks), reverse=True)[
            :10
        ]
        expected |= {(user, rank): score for rank, score in enumerate(top_scores, 1)}

    rows = queries.track_recommendations(spark, folders[tables]).collect()
    assert {row[:2]: row.score for row in rows} == pytest.approx(expected, abs=1e-9)


def test_churn_scores_outperform_inactivity_baseline(spark, folders, plays):
    train, holdout = split(plays, 28, "user_id")
    last_play_index = {play["user_id"]: index for index, play in enumerate(train)}
    retained_users = {play["user_id"] for play in holdout}

    users, churned, scores = zip(
        *queries.churn_scores(spark, folders["medium"]).collect()
    )
    assert as_multiset(zip(users, churned)) == as_multiset(
        (user, user not in retained_users) for user in last_play_index
    )
    inactivity_scores = [-last_play_index[user] for user in users]
    assert area_under_curve(churned, scores) > area_under_curve(
        churned, inactivity_scores
    )


@pytest.mark.filterwarnings("error::tempolake.learning.logistic.NothingToLearn")
def test_churn_model_trains_with_fifty_days_of_plays(spark, folders, plays):
    dataset = Dataset(spark, folders["medium"])
    end_date = get_play_date(plays[0]) + timedelta(50)
    plays_df = dataset.plays().where(to_date("stream_timestamp") < end_date)
    scored_df = churn.score_churn(
        plays_df, dataset.keyed(USERS), end_date - churn.HORIZON
    )
    users, churned, scores = zip(*scored_df.collect())
    train = [play for play in plays if get_play_date(play) < end_date - churn.HORIZON]
    last_play_index = {play["user_id"]: index for index, play in enumerate(train)}
    inactivity_scores = [-last_play_index[user] for user in users]
    assert (
        area_under_curve(churned, scores)
        > area_under_curve(churned, inactivity_scores) - 0.03
    )


def test_fit_logistic_warns_on_single_class_labels(spark):
    train_df = spark.range(8).selectExpr("double(id) AS feature", "true AS outcome")
    with pytest.warns(NothingToLearn, match="8 examples"):
        model = fit_logistic(train_df, "outcome", ["feature"])
    assert train_df.select(model.probability()).first()[0] == pytest.approx(0.9)


def test_skip_scores_outperform_user_skip_rate_baseline(spark, folders, plays):
    train, holdout = (
        [play for play in subset if play["listen_duration"] >= 0]
        for subset in split(plays, 14, "listen_duration")
    )
    labels_by_user = group_by_user(train, lambda play: play["listen_duration"] < 30)
    user_skip_rates = {
        user: np.mean(labels)
        for user, labels in labels_by_user.items()
        if user is not None
    }
    global_skip_rate = np.mean([play["listen_duration"] < 30 for play in train])

    rows_by_id = {
        row.stream_id: row
        for row in queries.skip_scores(spark, folders["medium"]).collect()
    }
    _, skipped, scores = zip(*(rows_by_id.pop(play["stream_id"]) for play in holdout))
    assert not rows_by_id and list(skipped) == [
        play["listen_duration"] < 30 for play in holdout
    ]
    baseline_scores = [
        user_skip_rates.get(play["user_id"], global_skip_rate) for play in holdout
    ]
    assert (
        area_under_curve(skipped, scores)
        > area_under_curve(skipped, baseline_scores) + 0.02
    )


def test_segments_have_low_within_cluster_variance(spark, folders, plays):
    segments_pdf = (
        queries.listener_segments(spark, folders["medium"])
        .orderBy("user_id")
        .toPandas()
    )
    plays_pdf = pd.DataFrame(plays)
    timestamps = plays_pdf.stream_timestamp.dt
    play_flags = pd.concat(
        [
            plays_pdf.listen_duration < 30,
            timestamps.weekday >= 5,
            timestamps.hour >= 18,
        ],
        axis=1,
    )
    flags_by_user = play_flags.groupby(plays_pdf.user_id)
    features = np.column_stack([flags_by_user.size(), flags_by_user.mean()])
    assert np.allclose(segments_pdf.iloc[:, 1:5], features)

    features[:, 0] = np.log(features[:, 0])
    points = (features - features.mean(0)) / features.std(0)
    labels = segments_pdf.segment.to_numpy()
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == labels
    ).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.52 * (points**2).sum()


def test_forecast_outperforms_seasonal_naive_baseline(spark, folders, plays):
    daily_counts = Counter((get_play_date(play), play["device_type"]) for play in plays)
    rows = queries.daily_streams_forecast(spark, folders["medium"]).collect()
    cutoff = get_play_date(plays[-1]) - timedelta(14)
    assert len(rows) == 14 * len(
        {device for day, device in daily_counts if day < cutoff}
    )

    forecast_error = naive_error = 0
    for day, device, actual, predicted in rows:
        assert actual == daily_counts[day, device]
        forecast_error += abs(predicted - actual)
        naive_error += abs(
            daily_counts[cutoff + timedelta((day - cutoff).days % 7 - 7), device]
            - actual
        )
    assert forecast_error < 0.95 * naive_error


def test_forecast_reproduces_weekly_seasonality_and_ignores_outlier(spark):
    start = at("2026-01-05")
    weekly_pattern = [1, 2, 3, 0, 5, 6, 7]
    daily_counts = weekly_pattern * 5
    daily_counts[17] += 500
    rows = [
        (start + timedelta(day), None)
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    history_df = literal_frame(
        spark, rows, "stream_timestamp TIMESTAMP_NTZ, device_type STRING"
    )
    forecast_df = forecast.forecast_daily_plays(
        history_df, date(2026, 2, 9), 7
    ).orderBy("play_date")
    assert [row.forecast_streams for row in forecast_df.collect()] == pytest.approx(
        weekly_pattern
    )


def test_holdout_data_does_not_leak_into_scores(spark, folders):
    dataset = Dataset(spark, folders["small"])
    cutoff = date(2025, 12, 20)
    plays_df = dataset.plays()
    users_df = dataset.keyed(USERS)
    is_before_cutoff = to_date("stream_timestamp") < cutoff

    def collect_scores(df):
        return {row[0]: row.score for row in df.collect()}

    train_dfs = plays_df.where(is_before_cutoff), users_df.where(
        to_date("updated_at") < cutoff
    )
    assert collect_scores(churn.score_churn(*train_dfs, cutoff)) == pytest.approx(
        collect_scores(churn.score_churn(plays_df, users_df, cutoff))
    )
    duration = col("listen_duration")
    perturbed_df = plays_df.withColumn(
        "listen_duration", when(is_before_cutoff, duration).otherwise(0)
    )
    perturbed_scores = collect_scores(skips.score_skips(perturbed_df, cutoff))
    original_scores = collect_scores(skips.score_skips(plays_df, cutoff))
    assert {key: perturbed_scores[key] for key in original_scores} == pytest.approx(
        original_scores
    )


@pytest.mark.filterwarnings("ignore::tempolake.learning.logistic.NothingToLearn")
@pytest.mark.parametrize(
    "query, limit",
    [
        (queries.churn_scores, 1),
        (queries.skip_scores, 1),
        (queries.listener_segments, 4),
        (queries.daily_streams_forecast, math.inf),
        (queries.track_recommendations, 2),
    ],
)
def test_models_handle_edge_case_rows_and_empty_input(spark, folders, query, limit):
    values = [row[-1] for row in query(spark, folders["odd"]).collect()]
    assert values and all(
        math.isfinite(value) and 0 <= value <= limit for value in values
    )
    assert not query(spark, folders["empty"]).collect()
