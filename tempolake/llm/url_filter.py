"""Classify URLs as allowed or blocked using rules, with a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of host and path. Features, gradients
and scores are all column expressions, and classifying a table requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import mul
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tempolake.llm.frames import typed_literal, scratch_tables

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

# Feature vectors have unit norm, so the loss curvature is at most 1/4 and this step size is safe.
_INITIAL_STEP_SIZE = 4.0

Vector = list[float]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, under the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Model weights, one per hash bucket. Bucket 0 is set for every URL and is the intercept."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        buckets: int = 1 << 14,
        max_iter: int = 12,
        penalty: float = 1e-4,
        max_examples: int = 100_000,
    ) -> UrlModel:
        """Train on the columns `url` and boolean `blocked`, for `max_iter` L-BFGS iterations.

        Uses at most `max_examples` distinct rows, sampled by hash. Rows with a null label are
        ignored. With no training examples, every URL scores 0.5 and is therefore allowed.
        """
        examples = (
            labelled_df.filter(col("blocked").isNotNull())
            .select(*parse_host_and_path(col("url")), col("blocked").cast("int"))
            .distinct()
            .orderBy(xxhash64("host", "path"), "host", "path", "blocked")
            .limit(max_examples)
            .select(
                "blocked",
                _extract_features(col("host"), col("path"), buckets).alias("features"),
            )
        )
        with scratch_tables(labelled_df.sparkSession) as store:
            # Coalesce the bounded sample to one partition so that iterations need no shuffle.
            examples = store(examples).coalesce(1)
            objective = partial(
                _compute_loss_and_gradient, examples, examples.count(), penalty
            )
            return cls(tuple(_minimize(objective, [0.0] * buckets, max_iter)))

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        return _predict_probability(
            _extract_features(host, path, len(self.weights)), self.weights
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path follows, up to `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` columns derived from `url`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is
    null and the URL is blocked if it scores above `threshold`. A null or malformed URL is scored
    as an empty host and path. Existing columns with these names are replaced; others are kept.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    rule_verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(dict(zip(("host", "path"), parse_host_and_path(col("url")))))
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_score", model.block_score(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def _extract_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, hashing host and path separately.

    N-grams never span a dot in the host or a slash in the path. Otherwise the last letter of a
    segment would be counted several times, combined with whatever common segment follows.
    """

    def hash_ngrams(text: Column, delimiter: str) -> Column:
        marker = lit(delimiter)
        padded = concat(marker, lower(text), marker)
        patterns = [
            lit(f"(?s)(?=(.[^{delimiter}]{{{n - 2}}}.))") for n in NGRAM_LENGTHS
        ]
        ngrams = concat(*(regexp_extract_all(padded, pattern) for pattern in patterns))
        return transform(
            ngrams, lambda ngram: 1 + pmod(F.hash(marker, ngram), lit(buckets - 1))
        )

    return array_distinct(
        concat(array(lit(0)), hash_ngrams(host, "."), hash_ngrams(path, "/"))
    )


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    """Return the predicted probability.

    Features and weights are passed as lambda arguments so that each is evaluated only once.
    """

    def predict(buckets: Column, weight_array: Column) -> Column:
        total = aggregate(
            buckets, lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
        )
        return 1 / (1 + exp(-total / sqrt(size(buckets))))

    weight_arrays = typed_literal(
        [[round(weight, 6) for weight in weights]], "ARRAY<ARRAY<DOUBLE>>"
    )
    return zip_with(array(features), weight_arrays, predict)[0]


def _compute_loss_and_gradient(
    examples: DataFrame, count: int, penalty: float, weights: Vector
) -> tuple[float, Vector]:
    """Return the L2-regularized mean log loss and its gradient. Collects one row per bucket."""
    errors = examples.select(
        "features",
        (_predict_probability(col("features"), weights) - col("blocked")).alias(
            "error"
        ),
    )
    terms = errors.select(
        explode("features").alias("bucket"),
        (col("error") / sqrt(size("features"))).alias("slope"),
        (-log(greatest(1 - F.abs("error"), lit(1e-15)))).alias("loss"),
    )
    loss = penalty / 2 * _dot(weights, weights)
    gradient = [penalty * weight for weight in weights]
    for bucket, gradient_sum, loss_sum in (
        terms.groupBy("bucket").sum("slope", "loss").collect()
    ):
        gradient[bucket] += gradient_sum / count
        loss += loss_sum / count if bucket == 0 else 0.0
    return loss, gradient


def _minimize(
    objective: Callable[[Vector], tuple[float, Vector]], point: Vector, max_iter: int
) -> Vector:
    """Minimize with L-BFGS, halving the step size and retrying if the loss doesn't decrease."""
    (loss, gradient), history, step_size = objective(point), [], 1.0
    for _ in range(max_iter if any(gradient) else 0):
        trial = _add_scaled(point, -step_size, _lbfgs_direction(gradient, history))
        trial_loss, trial_gradient = objective(trial)
        if trial_loss < loss:
            history.append(
                (
                    _add_scaled(trial, -1, point),
                    _add_scaled(trial_gradient, -1, gradient),
                )
            )
            point = trial
            loss = trial_loss
            gradient = trial_gradient
            step_size = 1.0
        else:
            step_size /= 2
    return point


def _lbfgs_direction(gradient: Vector, history: list[tuple[Vector, Vector]]) -> Vector:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion.

    `history` holds an `(s, y)` pair per accepted step: the change in position and in gradient.
    """
    alphas = []
    for s, y in reversed(history):
        alphas.append(_dot(s, gradient) / _dot(s, y))
        gradient = _add_scaled(gradient, -alphas[-1], y)
    scale = (
        _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
        if history
        else _INITIAL_STEP_SIZE
    )
    direction = [scale * component for component in gradient]
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction = _add_scaled(direction, alpha - _dot(y, direction) / _dot(s, y), s)
    return direction


def _dot(left: Vector, right: Vector) -> float:
    return sum(map(mul, left, right))


def _add_scaled(base: Vector, factor: float, other: Vector) -> Vector:
    return [x + factor * y for x, y in zip(base, other)]
