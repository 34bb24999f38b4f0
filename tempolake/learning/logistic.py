"""Logistic regression for large datasets with a few numeric features."""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, struct

from tempolake.scratch import materialize


class NothingToLearn(UserWarning):
    """The training labels or features do not vary, so every row gets the same score."""


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    train_df: DataFrame, label: str, features: Sequence[str]
) -> LogisticModel:
    """Fit a logistic regression for a boolean `label`, without sampling or binning.

    Duplicate examples are aggregated into one weighted row. If the labels or features do not vary,
    warn with `NothingToLearn` and return an intercept-only model of the smoothed positive rate.
    """
    label_expr = col(label).cast("double").alias(label)
    weighted_df = materialize(train_df.groupBy(*features, label_expr).count())
    total, positives, features_vary = weighted_df.agg(
        coalesce(F.sum("count"), lit(0)),
        coalesce(F.sum(col("count") * col(label)), lit(0)),
        F.min(struct(*features)) != F.max(struct(*features)),
    ).first()
    if not (0 < positives < total and features_vary):
        message = (
            f"cannot fit {label} on {total} examples, of which {positives:.0f} are true"
        )
        warnings.warn(message, NothingToLearn, stacklevel=2)
        return LogisticModel(math.log((positives + 1) / (total - positives + 1)), {})
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_df
    )
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=1e-3, maxIter=50
    )
    model = estimator.fit(vectors)
    return LogisticModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )


def get_label_window(df: DataFrame, cutoff: date, max_window: timedelta) -> timedelta:
    """Return the label window before `cutoff`: half of the history, capped at `max_window`."""
    (first_day,) = df.agg(F.min("day")).first()
    history_days = (cutoff - (first_day or cutoff)).days
    return min(max_window, timedelta(max(history_days // 2, 1)))
