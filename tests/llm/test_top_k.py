from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from tempolake.llm import queries
from tempolake.llm.top_k import EUCLIDEAN, INNER_PRODUCT, ExactSearch
from tempolake.llm.workers import BATCH_BYTES_SETTING
from tempolake.sources.literal import literal_frame
from tests.helpers import assert_same_table, as_multiset, run_sql, load_reference_sql

SCORE_FUNCTIONS = {
    INNER_PRODUCT: lambda x, y: x * y,
    EUCLIDEAN: lambda x, y: -((x - y) ** 2),
}


def brute_force_top_k(query_rows, candidate_rows, k, metric=INNER_PRODUCT):
    rows = []
    for query_id, query in query_rows:
        scored = [
            (
                -sum(
                    SCORE_FUNCTIONS[metric](*pair)
                    for pair in zip_longest(query, candidate, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, candidate in candidate_rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return rows


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("kind, unit", [("BIGINT", 1), ("DOUBLE", 0.125)])
def test_blockwise_top_k_matches_brute_force_with_ties_and_ragged_vectors(
    spark, metric, kind, unit
):
    rng = np.random.default_rng(8)
    vectors = [(rng.integers(-4, 5, 21).cumsum() * unit).tolist() for _ in range(400)]
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    vectors[1], vectors[10], vectors[20] = vectors[1][:5], [], [0 * unit] * 21
    rows = list(enumerate(vectors))
    ddl = f"vec_id BIGINT, embedding ARRAY<{kind}>"
    search = ExactSearch(metric, queries_per_block=15, candidates_per_block=150)
    result_df = search.top_k(
        literal_frame(spark, rows[::10], ddl), literal_frame(spark, rows, ddl), 7
    )
    assert as_multiset(result_df) == as_multiset(
        brute_force_top_k(rows[::10], rows, 7, metric)
    )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_bounds_prune_most_exact_score_computations(monkeypatch, metric):
    vectors = np.random.default_rng(9).integers(-4, 5, (5000, 64)).cumsum(axis=1)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    pair_counts = []
    original_exact_scores = ExactSearch._exact_scores

    def spy_exact_scores(search, *args):
        pair_counts.append(len(args[-1]))
        return original_exact_scores(search, *args)

    monkeypatch.setattr(ExactSearch, "_exact_scores", spy_exact_scores)
    ExactSearch(metric)._search(table[:50], table, 5)
    assert sum(pair_counts) < 0.03 * 50 * len(vectors)


def test_block_can_exceed_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1000)
    rows = list(
        enumerate(np.random.default_rng(10).integers(-9, 10, (300, 16)).tolist())
    )
    df = literal_frame(session, rows, "vec_id BIGINT, embedding ARRAY<BIGINT>")
    result_df = ExactSearch().top_k(df.filter("vec_id < 20"), df, 5)
    assert as_multiset(result_df) == as_multiset(brute_force_top_k(rows[:20], rows, 5))


def test_top_k_on_sample_embeddings_matches_reference_sql(spark, folders):
    query = queries.highest_inner_products
    expected = run_sql(folders["medium"], load_reference_sql(query))
    assert_same_table(query(spark, folders["medium"]).toArrow(), expected)


def test_handles_edge_case_vectors_and_empty_inputs(spark, tmp_path):
    valid_rows = [
        (0, [1.0, -0.01]),
        (-20, [0.5, 0.5]),
        (1, [2.0**50, 1.0]),
        (2, [0.5, 0.5]),
    ]
    valid_rows.append(valid_rows[-1])
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [*valid_rows, (None, [1.0, 1.0]), *zip((20, 40, 60, 80), invalid_vectors)]
    df = literal_frame(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    df.selectExpr("*", "1 AS row", "2 AS score").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    quantized_rows = [
        (vec_id, [int(64 * x // 1) for x in vector]) for vec_id, vector in valid_rows
    ]
    result_df = queries.highest_inner_products(spark, str(tmp_path))
    assert as_multiset(result_df) == as_multiset(
        brute_force_top_k(quantized_rows[:2], quantized_rows, 20)
    )
    assert ExactSearch().top_k(df, df.limit(0), 3).count() == 0
    assert ExactSearch().top_k(df.limit(0), df, 3).count() == 0


def test_scores_are_clamped_to_bigint_range(spark):
    rows = [(1, [2**62, 1]), (2, [2**62, 1]), (3, [1, 5])]
    df = literal_frame(spark, rows, "vec_id INT, embedding ARRAY<BIGINT>")
    result_df = ExactSearch().top_k(df.filter("vec_id = 1"), df, 2)
    assert as_multiset(result_df) == as_multiset(
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 2**62 + 5)]
    )
