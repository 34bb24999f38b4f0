"""Model scoring queries over a directory of source tables.

Cutoffs are relative to the date of the latest play, never to wall-clock time.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tempolake.learning import churn, forecast, recommendations, segments, skips
from tempolake.model import PLAYS, USERS
from tempolake.sources.dataset import Dataset

HOLDOUT = timedelta(days=14)


def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unheard tracks to each listener, holding out the last two weeks of plays."""
    data = Dataset(spark, data_dir)
    return recommendations.recommend(data.plays(), _get_holdout_cutoff(data, HOLDOUT))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn probabilities and actual labels for the last four weeks."""
    data = Dataset(spark, data_dir)
    return churn.score_churn(
        data.plays(), data.keyed(USERS), _get_holdout_cutoff(data, churn.HORIZON)
    )


def skip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip probability and actual label for each play in the last two weeks."""
    data = Dataset(spark, data_dir)
    return skips.score_skips(data.plays(), _get_holdout_cutoff(data, HOLDOUT))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by play count, listening times and skip rate."""
    return segments.assign_segments(
        segments.build_listening_features(Dataset(spark, data_dir).plays())
    )


def daily_streams_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual plays per device for the last 14 complete days."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_daily_plays(
        data.plays(), _get_holdout_cutoff(data, HOLDOUT), HOLDOUT.days
    )


def _get_holdout_cutoff(data: Dataset, holdout: timedelta) -> date:
    """Return the first date of the holdout period, or an arbitrary date if no play has one."""
    (latest_date,) = data.read(PLAYS).agg(to_date(F.max(PLAYS.change_column))).first()
    return (latest_date or date(2000, 1, 1)) - holdout
