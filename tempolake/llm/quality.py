"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference
in compressed size per input byte is calibrated into the probability that the text is good. Texts
are compressed in short blocks so that back-references within a text don't outweigh the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tempolake.llm.frames import select_id_and_text
from tempolake.llm.workers import ship_package
from tempolake.operators.ranking import first_per_key, top_k_per_group
from tempolake.scratch import materialize

BLOCK_BYTES = 256
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3
SCORE_THRESHOLD = 0.7

# Minimum input size for Zstandard training. Smaller inputs are used as raw-content dictionaries.
_MIN_TRAINING_BYTES = 4096

Example = tuple[bytes, int]


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier defined by two compression dictionaries and calibration weights."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_bytes: int = 16 << 20,
        dictionary_bytes: int = 128 << 10,
    ) -> CompressionClassifier:
        """Train on the documents marked 1 (good) or 0 (bad) in `labels` (`doc_id`, `label`).

        Whole texts are sampled by id hash, up to `max_examples` documents and `max_bytes` bytes
        per class. Calibration weights the classes to match the full label distribution and scores
        each example out of fold, using dictionaries built without it.

        Other labels, null ids and ids without a document are ignored. An id with conflicting
        labels is treated as bad. With fewer than two classes, every text's score falls back to the
        smoothed fraction of good labels, which is 0.5 if there are no labels.
        """
        examples, class_sizes = _sample_training_examples(
            select_id_and_text(docs), labels, max_examples, max_bytes
        )
        if len({label for _, label in examples}) < 2:
            prior_odds = (class_sizes.get(1, 0) + 1) / (class_sizes.get(0, 0) + 1)
            return cls(b"", b"", (float(np.log(prior_odds)), 0.0, 0.0))
        features, targets = [], []
        for fold in range(CALIBRATION_FOLDS):
            validation_set = examples[fold::CALIBRATION_FOLDS]
            train_set = [
                example
                for i, example in enumerate(examples)
                if i % CALIBRATION_FOLDS != fold
            ]
            dictionaries = _build_dictionaries(train_set, dictionary_bytes)
            features.append(
                _extract_features([text for text, _ in validation_set], *dictionaries)
            )
            targets += [label for _, label in validation_set]
        weights = _calibrate(np.vstack(features), np.array(targets), class_sizes)
        return cls(
            *_build_dictionaries(examples, dictionary_bytes), tuple(weights.tolist())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a `score` column with values from 0 to 1, without a shuffle.

        The score depends only on the full text, so identical texts get the same score. Null is
        treated as empty. Shorter texts are shrunk more towards the score of short labelled texts.
        """
        return docs.withColumn("score", self._scorer(docs)("text"))

    def keep_good(
        self, docs: DataFrame, threshold: float = SCORE_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving the input columns."""
        return docs.filter(self._scorer(docs)("text") >= threshold)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return _sigmoid(_extract_features(texts, self.good, self.bad) @ self.weights)

    def _scorer(self, docs: DataFrame):
        ship_package(docs.sparkSession)

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.large_binary()).fill_null(b"")
            return pa.array(self.probabilities(encoded.to_pylist()))

        return score_quality


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[Example], dict[int, int]]:
    """Return a size-limited sample ordered by class, and the labelled document count per class."""
    valid_labels = materialize(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    # Pre-filter by hash so that only about `max_examples` ids reach the task that ranks a class.
    class_size = when(col("label") == 1, class_sizes.get(1, 0)).otherwise(
        class_sizes.get(0, 0)
    )
    hash_fraction = shiftrightunsigned(xxhash64("doc_id"), 11) / (1 << 53)
    candidates = valid_labels.filter(hash_fraction * class_size < max_examples)
    sampled_labels = top_k_per_group(
        candidates, ["label"], [hash_fraction, "doc_id"], max_examples
    )
    texts = (
        docs.join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", coalesce("text", lit("")).cast("binary"))
        .filter(length("text") <= max_bytes)
    )
    cumulative_bytes = F.sum(length("text")).over(
        Window.partitionBy("label").orderBy("rank")
    )
    deduplicated = first_per_key(texts, ["doc_id"], ["text"]).withColumn(
        "filled", cumulative_bytes
    )
    rows = (
        deduplicated.filter(col("filled") <= max_bytes)
        .select("label", "rank", "text")
        .collect()
    )
    return [(bytes(text), label) for label, _, text in sorted(rows)], class_sizes


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _build_dictionaries(
    examples: Sequence[Example], max_dictionary_bytes: int
) -> tuple[bytes, ...]:
    """Build the good and bad dictionaries at the same size to avoid bias towards the larger one."""
    blocks_by_class = [
        [
            block
            for text, label in examples
            if label == class_label
            for block in _blocks(text)
        ]
        for class_label in (1, 0)
    ]
    min_class_bytes = min(sum(map(len, blocks)) for blocks in blocks_by_class)
    if min_class_bytes < _MIN_TRAINING_BYTES:
        return tuple(b"".join(blocks)[:min_class_bytes] for blocks in blocks_by_class)
    size = min(max_dictionary_bytes, min_class_bytes // 2)
    return tuple(
        zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
        for blocks in blocks_by_class
    )


def _compute_compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    ).compress
    return np.array([sum(map(len, map(compress, _blocks(text)))) for text in texts])


def _extract_features(
    texts: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return each text's features: an intercept, bytes saved per input byte and the prior's weight.

    Each text's length is padded by one block, which shrinks the noisy savings of very short texts
    towards a learned prior.
    """
    bytes_saved = _compute_compressed_sizes(
        texts, bad_dict
    ) - _compute_compressed_sizes(texts, good_dict)
    padded_sizes = np.array([len(text) + BLOCK_BYTES for text in texts])
    return np.column_stack(
        [np.ones(len(texts)), bytes_saved / padded_sizes, BLOCK_BYTES / padded_sizes]
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, class_sizes: dict[int, int]
) -> np.ndarray:
    """Fit Platt scaling with damped Newton steps. Soft targets keep the weights finite."""
    counts = np.bincount(labels)
    targets = np.where(
        labels == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2)
    )
    class_priors = np.array([class_sizes[0], class_sizes[1]]) / sum(
        class_sizes.values()
    )
    sample_weights = (class_priors * len(labels) / counts)[labels]
    weights = np.zeros(features.shape[1])
    ridge = 1e-4 * np.eye(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + ridge @ weights
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
