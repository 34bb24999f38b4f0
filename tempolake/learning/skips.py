"""Skip prediction for individual plays."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, log, to_date

from tempolake.functions.listening import is_skip
from tempolake.learning.logistic import fit_logistic, get_label_window
from tempolake.operators.joins import lookup
from tempolake.parallel import parallel_map
from tempolake.scratch import materialize

FACTORS = ("user_id", "track_id", "device_type")
# Pseudo-count that smooths each listener, track or device skip rate towards the global rate.
PRIOR_PLAYS = 10
# Factor weights are fitted on this trailing window, capped at half of the training period.
CALIBRATION_WINDOW = timedelta(days=14)


def score_skips(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return the skip probability and `skipped` label for each play on or after `cutoff`.

    Listener, track and device are target-encoded as log-odds shifts from their smoothed skip rates.
    To match scoring conditions, the weights are fitted on later plays than those used for the rates.
    """
    day = col("day")
    labeled_df = materialize(
        plays.filter(col("listen_duration") >= 0).select(
            "stream_id",
            *FACTORS,
            to_date("stream_timestamp").alias("day"),
            is_skip(col("listen_duration")).alias("skipped"),
        )
    )
    train_df = labeled_df.filter(day < cutoff)
    before_calibration = day < cutoff - get_label_window(
        train_df, cutoff, CALIBRATION_WINDOW
    )
    num_plays, num_skips = train_df.agg(count("*"), count_if("skipped")).first()
    global_rate = (num_skips + 1) / (num_plays + 2)

    def compute_shifts(factor: str) -> DataFrame:
        early = _shift(before_calibration, global_rate)
        final = _shift(lit(True), global_rate)
        return materialize(
            train_df.groupBy(factor).agg(early.alias("early"), final.alias("final"))
        )

    shifts = parallel_map(plays.sparkSession, compute_shifts, FACTORS)
    calibration_df = _add_log_odds_shifts(
        train_df.filter(~before_calibration), shifts, "early"
    )
    model = fit_logistic(
        calibration_df, "skipped", [f"{name}_shift" for name in FACTORS]
    )
    holdout_df = _add_log_odds_shifts(labeled_df.filter(day >= cutoff), shifts, "final")
    return holdout_df.select("stream_id", "skipped", model.probability().alias("score"))


def _shift(condition: Column, global_rate: float) -> Column:
    """Return a group's smoothed log-odds on plays matching `condition`, minus the global log-odds."""
    smoothed_skips = count_if(condition & col("skipped")) + PRIOR_PLAYS * global_rate
    rate = smoothed_skips / (count_if(condition) + PRIOR_PLAYS)
    return log(rate / (1 - rate)) - _log_odds(global_rate)


def _add_log_odds_shifts(
    plays: DataFrame, shifts: Sequence[DataFrame], period: str
) -> DataFrame:
    """Join each factor's log-odds shift for `period`, defaulting to 0 for unseen values."""
    for factor, factor_shifts in zip(FACTORS, shifts, strict=True):
        period_shifts = factor_shifts.select(
            factor, col(period).alias(f"{factor}_shift")
        )
        plays = lookup(plays, period_shifts, factor, "left").fillna(
            {f"{factor}_shift": 0.0}
        )
    return plays


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
