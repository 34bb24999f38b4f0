from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tempolake.llm import queries, url_filter
from tempolake.llm.url_filter import UrlModel, UrlRule, classify_urls
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset, final_plan
from tests.llm.corpus import words

LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"
ZERO_WEIGHT_MODEL = UrlModel((0.0,) * 8)


def make_labelled_urls(rng, count):
    """Generate synthetic labelled URLs. Blocked URLs have a spam keyword in the host or path."""
    rows = []
    for i in range(count):
        site, path = words(rng, 2)
        site += rng.choice(("-casino", "pills")) if i % 4 == 0 else ""
        path += "/jackpot" if i % 4 == 1 else ""
        rows.append((f"https://{site}.example/{path}", i % 4 < 2))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [(None, False), ("", False), ("https://unlabelled.example/", None)]
    return literal_frame(
        spark, make_labelled_urls(Random(1), 300) + edge_cases, LABELLED_SCHEMA
    )


def test_classifies_unseen_urls_by_host_and_path(spark, labelled):
    holdout_df = literal_frame(
        spark, make_labelled_urls(Random(2), 200), LABELLED_SCHEMA
    )
    predictions = classify_urls(holdout_df, UrlModel.fit(labelled)).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions]) > 0.97
    )


def test_fit_converges_to_minimum_loss(labelled):
    weights = np.array(UrlModel.fit(labelled, buckets=64, penalty=0.01).weights)
    training_df = labelled.dropna().select(
        url_filter._extract_features(*url_filter.parse_host_and_path(col("url")), 64),
        "blocked",
    )
    buckets, labels = zip(*training_df.collect())
    features = np.array(
        [np.isin(np.arange(64), indices) / len(indices) ** 0.5 for indices in buckets]
    )
    errors = 1 / (1 + np.exp(-features @ weights)) - labels
    assert np.abs(features.T @ errors / len(errors) + 0.01 * weights).max() < 1e-4


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://example.com/de/a://b\n",
            "example.com",
            "/de/a://b\n",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("http://a.org/" + "ü" * 200_000, "a.org", "/" + "ü" * 200_000, None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None, None)],
    ]
    pages_df = literal_frame(spark, [row[:1] for row in expected], "url STRING")
    pages_df = pages_df.selectExpr("url", "1 AS host", "2 AS rule", "3 AS features")
    result_df = classify_urls(pages_df, ZERO_WEIGHT_MODEL, queries.URL_RULES)
    assert as_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == as_multiset(expected)
    assert as_multiset(
        result_df.select("features", "block_score").distinct()
    ) == as_multiset([(3, 0.5)])


def test_classification_plan_has_no_python_udf_or_shuffle(spark, folders, labelled):
    pages_df = queries.read_table(spark, folders["small"], "pages")
    verdicts_df = queries.url_verdicts(pages_df, labelled.limit(0))
    assert verdicts_df.count() == pages_df.count()
    plan = final_plan(verdicts_df)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange", "html")
    )
    assert classify_urls(pages_df.limit(0), ZERO_WEIGHT_MODEL).count() == 0


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "example.org")
