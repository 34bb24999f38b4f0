from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tempolake.llm import jaccard_join, queries
from tempolake.llm.jaccard_join import JaccardJoin
from tempolake.parallel import parallel_map
from tests.helpers import (
    Interrupted,
    assert_same_table,
    as_multiset,
    run_sql,
    load_reference_sql,
)
from tests.llm.corpus import documents, apply_random_edits, words


def shingles(text, length):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - length + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + length]) for start in starts)


def brute_force_edges(rows, join):
    ids_by_shingles = defaultdict(list)
    for doc_id, text in sorted(rows):
        if shingle_set := shingles(text, join.shingle_words):
            ids_by_shingles[shingle_set].append(doc_id)
    edges = [
        (first_id, dup_id, 1.0)
        for first_id, *dup_ids in ids_by_shingles.values()
        for dup_id in dup_ids
    ]
    for a, b in combinations(ids_by_shingles, 2):
        if not a.isdisjoint(b) and len(a & b) >= Fraction(str(join.threshold)) * len(
            a | b
        ):
            edges.append(
                (ids_by_shingles[a][0], ids_by_shingles[b][0], len(a & b) / len(a | b))
            )
    return edges


def brute_force_components(rows, join):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for source, target, _ in brute_force_edges(rows, join):
        components |= dict.fromkeys(
            merged := components[source] | components[target], merged
        )
    return [
        (n, len(shingles(text, join.shingle_words)), min(components[n]))
        for n, text in rows
    ]


def make_mixed_corpus(seed):
    """Build clusters of texts of varying length and similarity, an edit chain, and shared boilerplate."""
    rng, texts = Random(seed), []
    boilerplate = words(rng, 12)
    for length in (1, 2, 4, 5, 7, 10, 16, 25, 40, 70, 130, 300):
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
            for _ in range(6)
        ]
        texts += [original + words(rng, extra) for extra in range(4)] + [
            boilerplate + original
        ]
    chain_text, cluster_base = words(rng, 100), words(rng, 90)
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(12)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 3)) for _ in range(80)
    ]
    texts += [boilerplate + words(rng, rng.randint(0, 3)) for _ in range(30)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.fixture
def cases(spark, at_scale):
    """Join configs that range from all-small to all-large sets, and from tiny blocks to unsplit clusters."""
    return [
        (spark, JaccardJoin()),
        (at_scale, JaccardJoin(4, 0.85, boundary=30, block_shingles=1500)),
        (spark, JaccardJoin(1, 0.5, boundary=10**6, block_shingles=3000)),
        (spark, JaccardJoin(2, 0.7, boundary=0, block_shingles=1)),
    ]


def test_components_match_brute_force(spark, cases):
    def check(session, join):
        rows = make_mixed_corpus(join.shingle_words)
        actual = join.components(documents(session, rows))
        assert as_multiset(actual) == as_multiset(
            brute_force_components(rows, join)
        ), join

    parallel_map(spark, lambda case: check(*case), cases)


def test_finds_all_pairs_with_split_posting_lists_and_suboptimal_shingle_order(
    spark, cases, monkeypatch
):
    def check(session, join):
        rows = make_mixed_corpus(10 + join.shingle_words)
        actual = join.pairs(documents(session, rows))
        assert as_multiset(actual) == as_multiset(brute_force_edges(rows, join)), join

    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_LANE", 10)
    monkeypatch.setattr(jaccard_join, "MAX_COMMON_SHINGLES", 50)
    parallel_map(spark, lambda case: check(*case), cases)


def test_sample_corpus_matches_reference_sql(spark, folders):
    query = queries.similarity_components
    expected = run_sql(folders["medium"], load_reference_sql(query))
    assert_same_table(query(spark, folders["medium"]).toArrow(), expected)


def test_verification_cost_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = Random(13)
    tile_counts = []
    original_verify = JaccardJoin._verify

    def spy_verify(join, docs, tiles, spanning):
        tile_counts.append(tiles.count())
        return original_verify(join, docs, tiles, spanning)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    original = words(rng, 200)
    rows = [(n, " ".join(apply_random_edits(rng, original, 1))) for n in range(3000)]
    components = JaccardJoin(block_shingles=10_000).components(documents(spark, rows))
    assert as_multiset(components.groupBy("component_id").count()) == as_multiset(
        [(0, 3000)]
    )
    assert sum(tile_counts) < 3 * len(rows)


def test_size_boundary_avoids_long_posting_lists(spark, monkeypatch):
    rng = Random(15)
    boilerplate = " ".join(words(Random(16), 28))
    boundaries = []

    def record_boundary_and_abort(join, prefixes, boundary):
        boundaries.append(boundary)
        raise Interrupted

    monkeypatch.setattr(JaccardJoin, "_postings", record_boundary_and_abort)
    # With only five unique words per document, each prefix includes two boilerplate shingles.
    overlapping = [(n, f"{boilerplate} {' '.join(words(rng, 5))}") for n in range(200)]
    unrelated = [(n, " ".join(words(rng, 33))) for n in range(200)]
    for rows in (overlapping, unrelated):
        with pytest.raises(Interrupted):
            JaccardJoin().pairs(documents(spark, rows))
    assert boundaries == [30, 0]


def test_handles_edge_case_rows(spark):
    rng = Random(14)
    long_text = words(rng, 200_000)
    cases = [
        (1, None, 0, 1),
        (2, " \t\x0b", 0, 2),
        (3, "", 0, 3),
        (4, "Two  words", 1, 4),
        (4, "Two  words", 1, 4),
        (5, "two\nWORDS", 1, 4),
        (None, "two words", 1, None),
        (6, "É x", 1, 6),
        (7, "é x", 1, 7),
        (8, "a " * 50, 1, 8),
        (9, "a a a a a", 1, 8),
        (10, "a a a a", 1, 10),
        (11, " ".join(long_text), 199_996, 11),
        (12, " ".join(long_text[20_000:]), 179_996, 11),
        (13, " ".join(long_text[:150_000]), 149_996, 13),
    ]
    docs = documents(
        spark, [case[:2] for case in cases], "size", "key", "component_id", "row"
    )
    assert as_multiset(JaccardJoin().components(docs)) == as_multiset(
        (n, *rest) for n, _, *rest in cases
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert as_multiset(deduplicated.select("doc_id")) == as_multiset(
        (n,) for n in {case[3] for case in cases}
    )


def test_handles_empty_table(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).count() == 0
