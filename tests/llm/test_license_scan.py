"""Tests for license scanning. The notices are synthetic, and some contain deliberate typos."""

import re
from random import Random

import pytest

from tempolake.llm import queries
from tempolake.llm.license_scan import NOTICES, Notice, NoticeScanner, scan_licenses
from tests.helpers import as_multiset, fetch_records
from tests.llm.corpus import documents, random_prose, words

BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng, phrase, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(phrase))
        phrase = (
            phrase[:pos]
            + rng.choice(["", "x", " ", "q" + phrase[pos]])
            + phrase[pos + 1 :]
        )
    return phrase


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.phrase)
def test_best_match_agrees_with_brute_force(notice):
    rng, scanner = Random(6), NoticeScanner([notice])
    for _ in range(40):
        noisy_phrase = add_typos(
            rng, notice.phrase, rng.randint(0, notice.max_edits + 1)
        )
        text = " ".join([*words(rng, rng.randint(0, 1)), noisy_phrase, *words(rng, 1)])
        tokens = split(text)
        spans = (
            " ".join(tokens[a:b]) for b in range(len(tokens) + 1) for a in range(b)
        )
        candidates = [
            span
            for span in spans
            if abs(len(span) - len(notice.phrase)) <= notice.max_edits
        ]
        distances = [
            d
            for span in candidates
            if (d := edit_distance(span, notice.phrase)) <= notice.max_edits
        ]
        _, matches = scanner.scan(text.encode())
        assert [match[2] for match in matches] == sorted(distances)[:1], text
        for _, _, edits, word_index, start, end in matches:
            assert (
                edit_distance(" ".join(split(text[start:end])), notice.phrase) == edits
            )
            assert len(split(text[:start])) == word_index


def test_base_phrase_positions_match_brute_force(spark, folders, tmp_path):
    texts = [row["text"] for row in fetch_records(folders["medium"], "FROM documents")]
    texts += [
        None,
        "",
        "...",
        "MIT_License mit license,MIT\n\n * LICENSE",
        "émit license",
    ]
    texts += [
        "permit license",
        "apache licenses",
        "Lesser General Public License; Apache-License",
    ]
    texts += [random_prose(Random(7), 30_000) + " MIT License"]
    docs = documents(spark, enumerate(texts), "labels", "base")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, tokens in enumerate(map(split, texts)):
        labels_by_pos = {
            pos: label
            for phrase, label in BASE_LICENSE_PHRASES.items()
            for pos, word in enumerate(tokens)
            if phrase.startswith(word)
            and tokens[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        labels = ",".join(sorted(set(labels_by_pos.values())))
        expected.append((doc_id, len(tokens), len(labels_by_pos), *bounds, labels))
    rows = queries.license_notices(spark, str(tmp_path)).collect()
    assert as_multiset(row[:6] for row in rows) == as_multiset(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_spans_index_original_text_and_edge_case_rows_are_preserved(spark):
    text = "Größe:\n# Apahe\n#   Licénse? No: APACHE  Licence."
    docs = documents(spark, [(None, text), (1, None), (1, None)], "matches")
    matched_row, *unmatched_rows = scan_licenses(docs).orderBy("doc_id").collect()
    (match,) = matched_row.matches
    assert (match.label, match.edits, match.word) == ("apache", 1, 4)
    assert text[match.start : match.end] == "APACHE  Licence"
    assert unmatched_rows == [(1, 0, [])] * 2
    assert scan_licenses(docs.limit(0)).count() == 0
    assert not any(row.matches for row in scan_licenses(docs, []).collect())


@pytest.mark.parametrize(
    "phrase, edits", [("MIT license", 0), ("two  spaces", 0), ("mit", 3)]
)
def test_rejects_invalid_notice(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)
