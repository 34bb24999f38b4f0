import zlib
from random import Random

import numpy as np
import pytest

from tempolake.llm import quality, queries
from tempolake.llm.quality import CompressionClassifier
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset, fetch_records
from tests.llm.corpus import documents, random_prose, words


def random_uppercase_text(rng, num_words):
    return "!! ".join(words(rng, num_words)).upper()


def make_labels(spark, rows):
    return literal_frame(spark, rows, "doc_id BIGINT, label INT")


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [
        (n, random_prose(rng, 12) if n % 3 else random_uppercase_text(rng, 80))
        for n in range(150)
    ]
    return documents(spark, rows), make_labels(
        spark, [(n, int(n % 3 > 0)) for n, _ in rows]
    )


@pytest.fixture(scope="module")
def classifier(training):
    return CompressionClassifier.fit(*training)


def test_held_out_predictions_are_accurate_and_calibrated(spark, folders):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, folders["medium"]).collect()
    }
    assert len(scored) == len(fetch_records(folders["medium"], "FROM documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in fetch_records(folders["medium"], "FROM labels")
    }
    held_out = [
        (*scored[doc_id][2:], true_labels[doc_id])
        for doc_id in true_labels
        if scored[doc_id].held_out
    ]
    scores, predicted, labels = np.array(held_out).T
    assert (predicted == labels).mean() > 0.94
    assert ((scores - labels) ** 2).mean() < 0.25 * labels.var()


def test_held_out_labels_do_not_affect_training(spark, folders):
    docs, labels = (
        queries.read_table(spark, folders["small"], t) for t in ("documents", "labels")
    )
    flipped = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    assert queries.quality_classifier(docs, flipped) == queries.quality_classifier(
        docs, labels
    )


def test_edge_case_scores_depend_only_on_full_text(spark, classifier):
    rng = Random(2)
    clean_text = random_prose(rng, 20)
    noisy_text = random_prose(rng, 200) + random_uppercase_text(rng, 100_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, noisy_text),
    ]
    docs = documents(spark, rows, "score", "label", "a.b")
    scored = classifier.score(docs)
    assert scored.columns == docs.columns and scored.count() == len(rows)
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[1] == scores[None] > 0.9 and scores[4] < 0.1
    assert 0 <= scores[2] == scores[3] <= 1
    filtered = classifier.keep_good(docs.filter("length(text) > 0"))
    assert as_multiset(filtered) == as_multiset(
        (*row, "extra", "extra", "extra") for row in rows[:3]
    )


def test_training_sample_respects_limits_without_truncating_texts(training):
    docs, labels = training
    examples, class_counts = quality._sample_training_examples(
        docs.union(docs), labels, max_examples=20, max_bytes=15_000
    )
    assert class_counts == {0: 50, 1: 100} and len(set(examples)) == len(examples)
    assert {text.decode() for text, _ in examples} <= {
        row.text for row in docs.collect()
    }
    for class_label in (0, 1):
        texts = [text for text, label in examples if label == class_label]
        assert 0 < len(texts) <= 20 and sum(map(len, texts)) <= 15_000


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(1, 1), (2, 1), (3, None), (None, 0), (9, 0)], 0.75),
        ([(1, 0), (1, 1)], 1 / 3),
    ],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, None), (3, "three")])
    classifier = CompressionClassifier.fit(docs, make_labels(spark, labels))
    assert [row.score for row in classifier.score(docs).collect()] == pytest.approx(
        [score] * 3
    )
    assert classifier.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "good, bad", [("fine", None), ("", ""), ("a" * 9000, "b" * 9000)]
)
def test_degenerate_training_texts_produce_valid_probabilities(spark, good, bad):
    docs = documents(spark, [(1, good), (2, bad), (3, good), (4, bad)])
    labels = make_labels(spark, [(1, 1), (2, 0), (3, 1), (4, 0)])
    scored = (
        CompressionClassifier.fit(docs, labels).score(docs).orderBy("doc_id").collect()
    )
    assert 1 >= scored[0].score >= scored[1].score >= 0
