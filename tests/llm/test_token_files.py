import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import udf
from tokenizers import Tokenizer

from tempolake.llm import queries, simple8b, token_files, tokenizing
from tempolake.llm.simple8b import PackedIds
from tempolake.llm.token_files import read_token_files, write_token_files
from tempolake.llm.tokenizing import TextEncoder
from tempolake.scratch import materialize
from tests.helpers import as_multiset, fetch_records
from tests.llm.corpus import documents, random_prose

FRAGMENTS = [*"aZ9'.,|<> \n\t\r\x00\x1c\x85\xa0\u2003\u3000éñ中😀"]
FRAGMENTS += ["'s", "'ll", "<|endoftext|>", "the"]
RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=6)


def vocabulary_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, database=None)
@given(RUNS, st.data())
def test_packed_ids_round_trip_in_full_and_by_range(runs, data):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 1 << bits, count, np.uint32) for bits, count in runs]
    ids = np.concatenate([np.empty(0, np.uint32), *parts])
    packed = PackedIds.from_bytes(PackedIds.pack(ids).to_bytes())
    assert np.array_equal(packed.unpack(), ids)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(packed.unpack(start, end), ids[start:end])


@pytest.mark.parametrize("selector", range(len(simple8b.COUNTS)))
def test_each_selector_fills_one_word(selector):
    max_id = min((1 << int(simple8b.WIDTHS[selector])) - 1, simple8b.ESCAPE - 1)
    (word,) = PackedIds.pack(
        np.full(simple8b.COUNTS[selector], max_id, np.uint32)
    ).words
    assert word >> 60 == selector


def test_large_ids_are_escaped_without_increasing_bit_width():
    packed = PackedIds.pack(np.array([1, 50_000, 2, simple8b.ESCAPE], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 0x7FFF << 45 | 2 << 30 | 0x7FFF << 15 | 1
    ]
    assert packed.escapes.tolist() == [50_000 - simple8b.ESCAPE, 0]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 3000)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = TextEncoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"))

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_matches_tokenizer()


def test_sample_corpus_round_trips_in_order(spark, folders, ids_of):
    docs = fetch_records(folders["medium"], "FROM documents ORDER BY doc_id")
    ids = [np.array(ids_of(doc["text"]), "<u4") for doc in docs]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        (doc["doc_id"] for doc in docs), offsets, map(len, ids), map(zlib.crc32, ids)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "100000")
    assert as_multiset(
        queries.token_file_digests(session, folders["medium"])
    ) == as_multiset(expected)


def test_edge_case_rows_round_trip_and_orphan_file_is_ignored(spark, tmp_path, ids_of):
    rows = [(None, "no id"), (-7, None), (0, ""), (3, "a"), (3, "b"), (3, "b")]
    rows.append((2**62, random_prose(Random(5), 20_000)))
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows[::-1], "ids", "start"), str(output_dir), vocabulary_path()
    )
    (output_dir / "tokens-000000-unfinished.s8b").write_bytes(b"S8B")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert actual == [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in pairwise(stored_rows)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), vocabulary_path())


def test_task_retry_after_file_write_does_not_duplicate_documents(
    spark, tmp_path, monkeypatch
):
    @udf("boolean")
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return True

    def materialize_with_forced_retry(segments_df):
        return materialize(segments_df.filter(fail_first_attempt("file")))

    monkeypatch.setattr(token_files, "materialize", materialize_with_forced_retry)
    rows = [(doc_id, "some words") for doc_id in range(50)]
    write_token_files(documents(spark, rows), str(tmp_path), vocabulary_path())
    assert len(list(tmp_path.glob("*.s8b"))) == 2
    stored_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert as_multiset(stored_df) == as_multiset(
        (doc_id, 3 * doc_id) for doc_id in range(50)
    )


def test_empty_table_produces_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary_path())
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_reading_corrupt_file_raises(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path), vocabulary_path()
    )
    (file,) = tmp_path.glob("*.s8b")
    # Deliberately corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\x01")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
