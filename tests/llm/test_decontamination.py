"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tempolake.llm import decontamination, queries
from tempolake.llm.decontamination import Decontaminator
from tempolake.llm.tiling import find_greedy_tiles
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset, fetch_records
from tests.llm.corpus import documents, apply_random_edits, random_prose, words

TOKENS = st.integers(0, 2)


def make_benchmark(spark, rows):
    return literal_frame(spark, rows, "item_id BIGINT, text STRING")


def split(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").lower())


def brute_force_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        match_lengths = {}
        for i in reversed(range(len(pattern))):
            for j in range(len(text)):
                if pattern[i] is not None and pattern[i] == text[j]:
                    match_lengths[i, j] = match_lengths.get((i + 1, j + 1), 0) + 1
        max_length = max(match_lengths.values(), default=0)
        if max_length < min_match:
            return sorted(tiles)
        i, j = min(
            start for start, length in match_lengths.items() if length == max_length
        )
        pattern[i : i + max_length] = text[j : j + max_length] = [None] * max_length
        tiles.append((i, j, max_length))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(TOKENS, max_size=30),
    st.lists(TOKENS | st.none(), max_size=50),
    st.integers(1, 4),
)
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_match):
    expected = brute_force_tiles(pattern, text, min_match)
    assert find_greedy_tiles(pattern, text, min_match) == expected


@pytest.mark.parametrize("session, slots", [("spark", 1 << 21), ("at_scale", 1)])
def test_leaks_match_brute_force_for_any_filter_size(
    request, monkeypatch, session, slots
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", slots)
    spark = request.getfixturevalue(session)
    rng = Random(11)
    boilerplate = words(rng, 9)
    items = [boilerplate * (n % 2) + words(rng, rng.randint(2, 30)) for n in range(12)]

    def make_text():
        item = apply_random_edits(rng, rng.choice(items), rng.randint(0, 4))
        split_points = sorted(rng.choices(range(len(item) + 1), k=4))
        segments = [
            item[a:b] for a, b in zip([0, *split_points], split_points + [len(item)])
        ]
        segments = rng.sample([*segments, boilerplate, words(rng, 8)], 6)
        return ", ".join(" ".join(segment) for segment in segments).title()

    docs = [(n, make_text()) for n in range(100)]
    expected = []
    for doc_id, text in docs:
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, split(text), 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tuple(tiles)))
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    actual = Decontaminator().leaks(documents(spark, docs), benchmark).collect()
    assert len(expected) > 30
    assert as_multiset(
        (*row[:3], tuple(map(tuple, row.tiles))) for row in actual
    ) == as_multiset(expected)


def test_flags_contaminated_documents_in_sample_corpus(spark, folders):
    contaminated = fetch_records(
        folders["medium"],
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
    )
    report = queries.benchmark_contamination(spark, folders["medium"]).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert contaminated and {row["doc_id"] for row in contaminated} <= flagged_ids
    assert len(flagged_ids) <= 1.1 * len(contaminated) and len(report) == 1000


def test_handles_edge_case_rows(spark):
    rng = Random(12)
    item = " ".join(words(rng, 20))
    items = [
        (5, item),
        (5, item),
        (4, item),
        (None, None),
        (6, ""),
        (7, "too few words"),
    ]
    benchmark = make_benchmark(spark, [*items, (8, "la " * 30)])
    clean = [(1, None), (2, ""), (3, "too few words"), (3, "too few words")]
    contaminated = [
        (None, item),
        (4, item),
        (4, item),
        (5, f"{random_prose(rng, 20_000)} {item}"),
    ]
    docs = documents(
        spark, [*clean, *contaminated, (6, "la " * 5000)], "coverage", "item_id", "docs"
    )

    report = Decontaminator().report(docs, benchmark).drop("tiles")
    expected = [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean]
    expected += [(doc_id, True, 2, 1.0, 4) for doc_id, _ in contaminated]
    assert as_multiset(report) == as_multiset([*expected, (6, True, 1, 1.0, 8)])
    filtered = Decontaminator().keep_clean(docs, benchmark)
    assert filtered.columns == docs.columns and as_multiset(
        filtered.select("doc_id", "text")
    ) == as_multiset(clean)


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a b c d")])
    benchmark = make_benchmark(spark, [(1, "a b c d")])
    assert Decontaminator().report(docs.limit(0), benchmark).count() == 0
    assert Decontaminator().keep_clean(docs, benchmark.limit(0)).count() == 1
