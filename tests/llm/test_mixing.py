from collections import Counter
from fractions import Fraction
from itertools import cycle, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tempolake.llm import queries
from tempolake.llm.mixing import fit_budget, mix, plan_mix
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset, largest_task_share, fetch_records

DOCUMENTS = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS = "source STRING, weight INT"


def redistribute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle((3, 1, 2)))), {}
    while weights:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def min_target_deviation(lengths, target):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {total + length for total in subset_sums}
    return min(abs(total - target % max(sum(lengths), 1)) for total in subset_sums)


def assert_meets_targets(spark, data_dir, docs):
    lengths = {doc_id: len((text or "").encode().split()) for doc_id, _, text in docs}
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source, _ in docs:
        source_sizes[source] += lengths[doc_id]
    targets = redistribute_targets(source_sizes)
    rows = queries.source_mix(spark, data_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc[0] for doc in docs)
    for row in rows:
        assert (row.size, row.source_size) == (
            lengths[row.doc_id],
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in {row.source: round(row.target) for row in rows}.items():
        doc_sizes = [row.size for row in rows if row.source == source]
        assert abs(sampled_sizes[source] - target) == min_target_deviation(
            doc_sizes, target
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_fit_budget_minimizes_deviation(histogram, fraction):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    budget = round(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_000)
    counts = 10**9 // lengths
    budget = int(0.3 * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget and selected / counts == pytest.approx(
        0.3, abs=0.001
    )


def test_minimizes_target_deviation_on_sample_corpus(spark, folders):
    docs = fetch_records(
        folders["medium"], "SELECT doc_id, source, text FROM documents"
    )
    assert_meets_targets(
        spark, folders["medium"], [tuple(doc.values()) for doc in docs]
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rng = Random(10)
    sources = [None, "", "Z", "a", "é", "😀", "\uffff"]
    docs = [(n, rng.choice(sources), "w\x0b" * rng.randint(0, 9)) for n in range(300)]
    docs += [
        (None, "a", "x\xa0y"),
        (300, "wordless", None),
        (301, "wordless", " "),
        *docs[:5],
    ]
    df = literal_frame(spark, docs, DOCUMENTS).selectExpr(
        "*", "'x' AS size", "1 AS row"
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_meets_targets(spark, str(tmp_path), docs)
    assert mix(df.limit(0), queries.source_weights(df.limit(0))).count() == 0


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, "ab"[n % 2], "w " * (1 + n % 3)) for n in range(120)]
    rows += [(500, "unweighted", "w " * 12), (501, "unweighted", None)]
    docs = literal_frame(spark, rows, DOCUMENTS).selectExpr(
        "*", "'x' AS copies", "1 AS `a.b`"
    )
    weights = literal_frame(spark, [("a", 3), ("b", 1), ("absent", 5)], WEIGHTS)

    plan_rows = plan_mix(docs, weights, max_epochs=2).collect()
    mixed = mix(docs.repartition(5), weights, max_epochs=2)
    assert mixed.dtypes == docs.dtypes
    sample_counts = Counter(row.doc_id for row in mixed.collect())
    assert sample_counts == +Counter({row.doc_id: row.copies for row in plan_rows})
    for source, word_count in {"a": 189, "b": 63, "unweighted": 0}.items():
        assert (
            sum(row.copies * row.size for row in plan_rows if row.source == source)
            == word_count
        )
    reseeded = mix(docs, weights, max_epochs=2, seed=1)
    assert Counter(row.doc_id for row in reseeded.collect()) != sample_counts


def test_long_document_is_not_truncated(spark):
    docs = literal_frame(spark, [(1, "a", "w " * 500_000), (2, "a", "w w")], DOCUMENTS)
    plan = plan_mix(docs, literal_frame(spark, [("a", 1)], WEIGHTS), volume=0.9)
    assert as_multiset(plan.select("doc_id", "size", "copies")) == as_multiset(
        [(1, 500_000, 1), (2, 2, 0)]
    )


def test_single_source_and_length_does_not_cause_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(4000).selectExpr(
        "id AS doc_id", "'a' AS source", "'w w' AS text"
    )
    mixed = mix(docs, literal_frame(session, [("a", 1)], WEIGHTS), volume=0.75)
    assert mixed.count() == 3000 and largest_task_share(mixed) < 0.25
