import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest

from tempolake.llm import queries, sharding
from tempolake.llm.sharding import assign_shards, write_shards
from tests.helpers import final_plan, fetch_records
from tests.llm.corpus import documents


def min_max_partition_size(sizes, num_partitions):
    """Return the smallest possible maximum size of contiguous partitions, using dynamic programming."""
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(num_partitions - 1):
        best = [
            min(max(best[i], total - prefix_sums[i]) for i in range(j + 1))
            for j, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_optimal_partition(assignments, rows, num_shards):
    """Assert that the shard assignment is valid and optimal, and return each shard's size in bytes."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    groups = defaultdict(list)
    for doc_id, text in sorted_rows:
        content = (text or "").encode()
        groups[content].append((doc_id, len(content) + 1, zlib.crc32(content)))
    assignments = sorted(assignments.collect(), key=lambda row: (row.shard, row.slot))
    assert [(r.doc_id, r.size, r.text_crc32) for r in assignments] == sum(
        groups.values(), []
    )

    shard_sizes, row_counts = Counter(), Counter()
    for row in assignments:
        assert 0 <= row.shard < num_shards and row.slot == row_counts[row.shard]
        shard_sizes[row.shard] += row.size
        row_counts[row.shard] += 1
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(groups)
    group_sizes = [sum(size for _, size, _ in group) for group in groups.values()]
    assert max(shard_sizes.values()) == min_max_partition_size(group_sizes, num_shards)
    return shard_sizes


@pytest.mark.parametrize("seed, shards, probes", [(1, 2, 2), (2, 4, 16), (3, 1, 2048)])
def test_minimizes_max_shard_size(spark, monkeypatch, seed, shards, probes):
    monkeypatch.setattr(sharding, "CAPACITIES_PER_PASS", probes)
    rng = Random(seed)
    rows = [(n, "é" * rng.randint(0, 40)) for n in rng.sample(range(-99, 99), 40)]
    assert_optimal_partition(
        assign_shards(documents(spark, rows), shards), rows, shards
    )


def test_sample_corpus_is_sharded_evenly_without_python_udfs(spark, folders):
    rows = [
        (row["doc_id"], row["text"])
        for row in fetch_records(folders["medium"], "FROM documents")
    ]
    result = queries.balanced_shards(spark, folders["medium"])
    shard_sizes = assert_optimal_partition(result, rows, 8)
    assert len(shard_sizes) == 8 and min(shard_sizes.values()) > 0.9 * max(
        shard_sizes.values()
    )
    assert not any(
        keyword in final_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_large_duplicate_group_is_not_split_and_no_shard_is_empty(at_scale):
    rows = [(n, "copy" if n % 3 == 1 else f"{n:04}") for n in range(300)]
    shard_sizes = assert_optimal_partition(
        assign_shards(documents(at_scale, rows), 8), rows, 8
    )
    assert len(shard_sizes) == 8


def test_handles_edge_case_rows_and_more_shards_than_groups(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, "x" * 2_000_000),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = documents(spark, rows, "size", "shard", "start")
    assert_optimal_partition(assign_shards(docs, 6), rows, 6)
    assert assign_shards(docs.limit(0), 6).count() == 0


def test_write_shards_preserves_assigned_row_order(spark, tmp_path):
    rows = [(n, f"text {n % 15}") for n in range(40)]
    docs = documents(spark, rows, "shard", "digest", "row")
    write_shards(docs, f"{tmp_path}/shards", 3)
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    written = [
        (file.parent.name, doc_id)
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assignments = assign_shards(docs, 3).orderBy("shard", "slot").collect()
    assert written == [(f"shard={row.shard}", row.doc_id) for row in assignments]
