import re
from random import Random

import pytest

from tempolake.llm import queries
from tempolake.llm.span_dedup import SpanDeduplicator
from tests.helpers import as_multiset, fetch_records
from tests.llm.corpus import documents, apply_random_edits, random_prose, words


def split_sentences(text):
    sentences = []
    for line in (text or "").encode().split(b"\n"):
        sentences.append([])
        for word in line.split():
            sentences[-1].append(word)
            if re.search(rb"[.!?][\"')\]]?$", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def find_duplicate_positions(rows, window_size):
    """Map each doc_id to the word positions covered by a previously seen window of `window_size` words."""
    seen, positions = set(), {}
    for doc_id, text in sorted(rows):
        tokens, positions[doc_id] = (text or "").encode().lower().split(), set()
        for start in range(len(tokens) - window_size + 1):
            content = b" ".join(tokens[start : start + window_size])
            positions[doc_id].update(
                range(start, start + window_size) if content in seen else ()
            )
            seen.add(content)
    return positions


def reference_span_dedup(rows, deduplicator):
    """Return each document's retained words by scanning in order and tracking seen spans and windows."""

    def meets_min_length(span):
        word_count = sum(map(len, span))
        meets_minimums = (
            len(span) >= deduplicator.sentences and word_count >= deduplicator.min_words
        )
        return meets_minimums or word_count >= deduplicator.enough_words

    seen = set()
    retained = {}
    dup_positions = find_duplicate_positions(rows, deduplicator.window_words)
    for doc_id, text in sorted(rows):
        sentences, spans, removed = split_sentences(text), set(), set()
        for i in range(len(sentences)):
            forward = ((i, end) for end in range(i + 1, len(sentences) + 1))
            backward = ((start, i + 1) for start in range(i, -1, -1))
            for candidates in (forward, backward):
                spans.add(
                    next(
                        (
                            span
                            for span in candidates
                            if meets_min_length(sentences[span[0] : span[1]])
                        ),
                        None,
                    )
                )
        for start, end in sorted(spans - {None}):
            content = b" ".join(
                word for sentence in sentences[start:end] for word in sentence
            ).lower()
            removed.update(range(start, end) if content in seen else ())
            seen.add(content)
        indexed_words = enumerate(
            (i, word) for i, sentence in enumerate(sentences) for word in sentence
        )
        retained[doc_id] = [
            word
            for pos, (i, word) in indexed_words
            if i not in removed and pos not in dup_positions[doc_id]
        ]
    return retained


def assert_matches_reference(result, rows, deduplicator):
    expected = reference_span_dedup(rows, deduplicator)
    originals = dict(rows)
    actual = result.collect()
    assert {row.doc_id: row.text.encode().split() for row in actual} == expected
    for row in actual:
        original = originals[row.doc_id].encode()
        num_removed = sum(
            len(original[start:end].split()) for start, end in row.removed
        )
        assert (
            row.n_removed_words
            == num_removed
            == len(original.split()) - len(expected[row.doc_id])
        )
        assert row.n_sentences == len(split_sentences(originals[row.doc_id]))
        assert row.removed or row.text == originals[row.doc_id]


@pytest.mark.parametrize(
    "settings", [SpanDeduplicator(), SpanDeduplicator(2, 1, 10**6)]
)
def test_removed_spans_match_reference(any_session, settings):
    rng = Random(3)
    passages = [random_prose(rng, rng.randint(1, 9)) for _ in range(8)]
    passages += [
        passages[0].upper(),
        f'"{random_prose(rng, 6)}"',
        random_prose(rng, 9),
    ] * 2

    def make_text():
        parts = [
            rng.choice([random_prose(rng, 2), rng.choice(passages)]) for _ in range(5)
        ]
        return "".join(
            part + rng.choice([" ", "\n", " \n\n", " and "]) for part in parts
        )

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(-50, 500), 80)]
    assert_matches_reference(
        settings.remove_repeats(documents(any_session, rows)), rows, settings
    )


@pytest.mark.parametrize("stop", ["", "."])
def test_removes_mid_sentence_duplicates_at_word_boundaries(any_session, stop):
    rng, rows, expected = Random(5), [], {}
    for i, length in enumerate([50, 51, 52, 60, 77, 300] * 5):
        passage = words(rng, length)
        passage[length // 2] += stop
        for copy_index in range(3):
            doc_id = 3 * i + copy_index
            prefix = [*words(rng, rng.randrange(60)), f"before{doc_id}"]
            suffix = [f"after{doc_id}", *words(rng, rng.randrange(60))]
            rows.append((doc_id, " ".join(prefix + passage + suffix)))
            retained = [] if copy_index and length > 50 else passage
            expected[doc_id] = " ".join(prefix + retained + suffix), length - len(
                retained
            )
    actual = (
        SpanDeduplicator().remove_repeats(documents(any_session, rows[::-1])).collect()
    )
    assert {row.doc_id: (row.text, row.n_removed_words) for row in actual} == expected


@pytest.mark.parametrize("length", [51, 3])
def test_overlapping_and_edited_excerpts_match_reference(any_session, length):
    rng = Random(6)
    deduplicator = SpanDeduplicator(window_words=length)
    sources = [
        words(rng, 400),
        random_prose(rng, 12, longest=70).split(),
        words(rng, 7) * 40,
    ]

    def make_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return apply_random_edits(
            rng, source[start : start + rng.randint(45, 160)], rng.randrange(3)
        )

    texts = [
        " ".join(make_excerpt() + words(rng, 3) + make_excerpt()) for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-50, 500), 80), texts + texts[:20]))
    assert_matches_reference(
        deduplicator.remove_repeats(documents(any_session, rows)), rows, deduplicator
    )


def test_mid_sentence_removal_with_duplicate_and_null_ids(spark):
    tokens = words(Random(7), 51)
    passage = (
        f"{' '.join(tokens[:24])}. {' '.join(tokens[24:27])}. {' '.join(tokens[27:])}"
    )
    cases = [
        (1, f"a {passage} b", f"a {passage} b", 0, 0),
        (1, f"c {passage} d", f"c {passage} d", 0, 0),
        (2, f"e {passage} f", "e f", 1, 51),
        (2, f"g {passage.replace(' ', '  ').replace('a', 'A')}", "g", 2, 51),
        (None, f"h {passage} i {passage} j", f"h {passage} i j", 1, 51),
    ]
    result = SpanDeduplicator().remove_repeats(
        documents(spark, [case[:2] for case in cases])
    )
    result = result.select("doc_id", "text", "n_removed_sentences", "n_removed_words")
    assert as_multiset(result) == as_multiset(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_sample_corpus_matches_reference(spark, folders):
    rows = [
        (row["doc_id"], row["text"])
        for row in fetch_records(folders["medium"], "FROM documents")
    ]
    result = queries.texts_without_repeats(spark, folders["medium"])
    assert_matches_reference(result, rows, SpanDeduplicator())


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    passage = " ".join(words(rng, 60))
    long_text = random_prose(rng, 30_000)
    cases = [
        (1, f"Start.\n{passage}\nEnd.", f"Start.\n{passage}\nEnd."),
        (1, f"Start.\n{passage}\nEnd.", f"Start.\n{passage}\nEnd."),
        (2, f"Own words. {passage}\n\nMore of them.", "Own words.\n\nMore of them."),
        (None, f"{passage}\n{passage}", passage),
        (3, None, None),
        (4, "", ""),
        (5, " Too short. ", " Too short. "),
        (6, " Too short. ", " Too short. "),
        (7, long_text, long_text),
        (8, long_text, ""),
    ]
    docs = documents(spark, [case[:2] for case in cases], "seen", "span", "removed")
    result = SpanDeduplicator().remove_repeats(docs).select("doc_id", "text")
    assert as_multiset(result) == as_multiset(
        (doc_id, expected) for doc_id, _, expected in cases
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " ")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    result = SpanDeduplicator().remove_repeats(documents(spark, rows))
    assert as_multiset(result.select("doc_id", "text")) == as_multiset(rows)
