"""Analytics queries over a directory of source tables.

Exact reports deduplicate plays, keeping the latest version of each. Approximate reports count
every source row, which avoids the deduplication shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from tempolake.analytics import (
    accounts,
    charts,
    engagement,
    sketches,
    subscriptions,
    transitions,
)
from tempolake.gold.reports import overwrite_gold_table
from tempolake.lake import Lake
from tempolake.model import ARTISTS, CONTACTS, DATES, PLAYS, TRACKS, USERS
from tempolake.sources.dataset import Dataset


def top_artists_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most played artists in each listener country."""
    dataset = Dataset(spark, data_dir)
    return charts.rank_artists_by_country(
        *map(dataset.current, (PLAYS, USERS, TRACKS, ARTISTS))
    )


def genre_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's weekly plays, listeners and share of all plays."""
    dataset = Dataset(spark, data_dir)
    return charts.compute_genre_shares(dataset.plays(), _load_track_genres(dataset))


def weekly_chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly top five over all history, with last week's rank and weeks on the chart."""
    return charts.compute_chart_movement(Dataset(spark, data_dir).plays())


def completion_by_duration_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completion rates of short, medium and long tracks on each device."""
    dataset = Dataset(spark, data_dir)
    return engagement.compute_completion_rates(dataset.plays(), dataset.current(TRACKS))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dashboard totals for every combination of country, plan and device."""
    dataset = Dataset(spark, data_dir)
    cube = engagement.build_dashboard_cube(dataset.plays(), dataset.current(USERS))
    return overwrite_gold_table(Lake.scratch(spark), "listening_cube", cube)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, trailing 7-day and trailing 28-day active users, and stickiness."""
    return engagement.compute_rolling_active_users(Dataset(spark, data_dir).plays())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first play."""
    return engagement.compute_weekly_retention(Dataset(spark, data_dir).plays())


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly active user growth into new, retained, returning and churned users."""
    return engagement.compute_growth_accounting(Dataset(spark, data_dir).plays())


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's full history: totals, distinct tracks, active days, top track."""
    return engagement.summarize_listeners(Dataset(spark, data_dir).plays())


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between subscription plans per month."""
    return subscriptions.count_plan_transitions(Dataset(spark, data_dir).keyed(USERS))


def daily_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active subscriptions per plan for every day in the date dimension."""
    dataset = Dataset(spark, data_dir)
    return subscriptions.count_daily_subscribers(
        dataset.history(USERS), dataset.read(DATES)
    )


def next_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five tracks that listeners most often play right after each track."""
    return transitions.get_top_successors(_load_transitions(Dataset(spark, data_dir)))


def track_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank on the track transition graph."""
    return transitions.compute_pagerank(_load_transitions(Dataset(spark, data_dir)))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared email addresses, directly or transitively."""
    return accounts.group_linked_accounts(Dataset(spark, data_dir).read(CONTACTS))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per plan for days, weeks and months from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    daily_sketches = sketches.build_daily_user_sketches(
        dataset.read(PLAYS), dataset.first_delivered(USERS)
    )
    return sketches.estimate_active_users_by_period(
        overwrite_gold_table(Lake.scratch(spark), "daily_listeners", daily_sketches)
    )


def approx_listen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listening time percentiles, which are robust to outliers, per week and device."""
    return sketches.estimate_listen_quantiles(Dataset(spark, data_dir).read(PLAYS))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's heavy-hitter tracks, using sketches that don't grow with the catalog."""
    return sketches.find_heavy_hitter_tracks(Dataset(spark, data_dir).read(PLAYS))


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of genres."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_genre_overlap(
        dataset.read(PLAYS), _load_track_genres(dataset)
    )


def _load_transitions(dataset: Dataset) -> DataFrame:
    return transitions.extract_track_transitions(
        transitions.prepare_listening_events(dataset.plays())
    )


def _load_track_genres(dataset: Dataset) -> DataFrame:
    return charts.get_track_genres(dataset.current(TRACKS), dataset.current(ARTISTS))
