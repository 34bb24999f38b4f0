"""Exact nearest neighbour search, pruned by segment statistics at multiple resolutions.

Split two vectors into segments of length n. Given each segment's mean m and standard deviation s,

    |x - y|^2  >=  sum of n * ((m_x - m_y)^2 + (s_x - s_y)^2).

Since 2 * x.y = |x|^2 + |y|^2 - |x - y|^2, this also gives an upper bound on the inner product.
Shorter segments give a tighter bound at a higher cost. Each pair is checked from coarse to fine and
pruned once it cannot beat its query's current k-th best. Only unpruned pairs are scored exactly.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms one group of
bounded size. Neither side is broadcast or collected, so both can be arbitrarily large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tempolake.llm.workers import ddl_to_arrow_schema, ship_package
from tempolake.operators.ranking import top_k_per_group

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
_TOLERANCE = 1e-9
# Above this fraction of active pairs, one dense matrix product computes the bounds faster.
_DENSE_SHARE = 1 / 32
_CANDIDATES_PER_STEP = 1024
_ELEMENTS_PER_CHUNK = 1 << 17
_MAX_LONG = (1 << 63) - 1


@dataclass(frozen=True)
class ExactSearch:
    """Exact top-k search, configured by metric, segment lengths (coarse to fine) and block sizes.

    Higher scores are better. With `EUCLIDEAN` the score is the negated squared distance.
    """

    metric: str = INNER_PRODUCT
    segment_lengths: tuple[int, ...] = (16, 4, 2)
    queries_per_block: int = 1024
    candidates_per_block: int = 16384

    def __post_init__(self) -> None:
        if self.metric not in (INNER_PRODUCT, EUCLIDEAN):
            raise ValueError(f"unknown metric {self.metric!r}")

    def top_k(self, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
        """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

        Both inputs need `vec_id` and `embedding` columns; others are ignored. Ranks start at 1,
        ties go to the smaller id, and candidates with the same id as the query are excluded.
        Integer vectors get exact integer scores, clamped to the range of a long.

        Rows with a null id, a null vector, or a null, NaN or infinite component are dropped.
        Shorter vectors are zero-padded. Duplicate candidates may appear more than once, and queries
        with the same id share one ranking.
        """
        ship_package(queries.sparkSession)
        element_types = [
            df.schema["embedding"].dataType.elementType for df in (queries, candidates)
        ]
        numeric_type = (
            "BIGINT"
            if all(isinstance(dtype, IntegralType) for dtype in element_types)
            else "DOUBLE"
        )
        queries, candidates = _filter_valid_vectors(
            queries, numeric_type
        ), _filter_valid_vectors(candidates, numeric_type)
        n_query_blocks = max(-(-queries.count() // self.queries_per_block), 1)
        n_candidate_blocks = max(-(-candidates.count() // self.candidates_per_block), 1)
        queries = queries.select(
            "*",
            _block_id(n_query_blocks).alias("row"),
            _explode_block_ids(n_candidate_blocks).alias("column"),
        )
        candidates = candidates.select(
            "*",
            _explode_block_ids(n_query_blocks).alias("row"),
            _block_id(n_candidate_blocks).alias("column"),
        )

        ddl = f"query_id BIGINT, vec_id BIGINT, score {numeric_type}"
        schema = ddl_to_arrow_schema(ddl)

        def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            if not (len(query_block) and len(candidate_block)):
                return schema.empty_table()
            return pa.table(
                self._search(query_block, candidate_block.sort_by("vec_id"), k),
                schema=schema,
            )

        blocks = queries.groupBy("row", "column").cogroup(
            candidates.groupBy("row", "column")
        )
        block_top_k = blocks.applyInArrow(search_block, ddl)
        ranked = top_k_per_group(
            block_top_k, ["query_id"], [desc("score"), "vec_id"], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _search(
        self, query_block: pa.Table, candidate_block: pa.Table, k: int
    ) -> list[np.ndarray]:
        """Return the top `k` matches per query within one pair of blocks.

        Candidates are processed in batches that grow as the pruning thresholds rise.
        """
        query_ids = query_block["vec_id"].to_numpy()
        candidate_ids = candidate_block["vec_id"].to_numpy()
        queries, candidates = _to_matrices(
            query_block["embedding"], candidate_block["embedding"]
        )
        query_summaries = [
            self._summary(queries, n, as_query=True) for n in self.segment_lengths
        ]
        thresholds = np.full(len(queries), -np.inf)
        top_matches = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.dtype),
        )
        start = 0
        while start < len(candidates):
            end = start + min(max(start, 2 * k, 1), _CANDIDATES_PER_STEP)
            batch = candidates[start:end]
            active_mask = query_ids[:, None] != candidate_ids[start:end]
            for segment_length, summary in zip(self.segment_lengths, query_summaries):
                _prune_candidates(
                    active_mask,
                    summary,
                    self._summary(batch, segment_length, as_query=False),
                    thresholds,
                )
            rows, columns = np.nonzero(active_mask)
            scores = self._exact_scores(queries, batch, rows, columns)
            meets_threshold = scores >= thresholds[rows]
            matches = (
                rows[meets_threshold],
                candidate_ids[start + columns[meets_threshold]],
                scores[meets_threshold],
            )
            top_matches = _select_top_k(
                *map(np.concatenate, zip(top_matches, matches)), k, thresholds
            )
            start = end
        return [query_ids[top_matches[0]], top_matches[1], top_matches[2]]

    def _summary(
        self, vectors: np.ndarray, segment_length: int, as_query: bool
    ) -> np.ndarray:
        """Build summary vectors whose query-candidate dot product is an upper bound on the score."""
        padded = np.pad(
            vectors.astype(np.float64),
            ((0, 0), (0, -vectors.shape[1] % segment_length)),
        )
        segments = padded.reshape(len(vectors), -1, segment_length)
        statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        squared_norms = (padded**2).sum(axis=1)
        ones = np.ones(len(vectors))
        if self.metric == EUCLIDEAN:
            scale = 2 * segment_length
            norm_term = (_TOLERANCE - 1) * squared_norms
        else:
            scale = segment_length
            norm_term = _TOLERANCE * squared_norms
        if as_query:
            return np.column_stack([scale * statistics, norm_term, ones])
        return np.column_stack([statistics, ones, norm_term])

    def _exact_scores(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        score_fn = (
            _negative_squared_distances if self.metric == EUCLIDEAN else _inner_products
        )
        magnitude_bound = sum(
            np.abs(matrix.astype(np.float64)).max() for matrix in (queries, candidates)
        )
        if (
            queries.dtype.kind == "f"
            or magnitude_bound**2 * queries.shape[1] < _MAX_LONG / 2
        ):
            return _score_pairs(score_fn, queries, candidates, rows, columns)
        scores = _score_pairs(
            score_fn, queries.astype(object), candidates.astype(object), rows, columns
        )
        return np.clip(scores, -_MAX_LONG, _MAX_LONG).astype(np.int64)


def is_finite(vector: Column) -> Column:
    """Check that all components are finite. Never true for a null vector or null components."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def _filter_valid_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    return vectors.filter(
        col("vec_id").isNotNull() & is_finite(col("embedding"))
    ).select(
        col("vec_id").cast("long"), col("embedding").cast(f"ARRAY<{numeric_type}>")
    )


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    columns = [column.combine_chunks() for column in columns]
    lengths_by_column = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(lengths.max() for lengths in lengths_by_column))
    matrices = []
    for column, lengths in zip(columns, lengths_by_column):
        values = column.flatten().to_numpy()
        matrices.append(np.zeros((len(column), width), values.dtype))
        matrices[-1][np.arange(width) < lengths[:, None]] = values
    return matrices


def _prune_candidates(
    active_mask: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    thresholds: np.ndarray,
) -> None:
    """Clear `active_mask` in place for pairs whose upper bound is below the query's threshold."""
    if np.count_nonzero(active_mask) > _DENSE_SHARE * active_mask.size:
        active_mask &= ~(queries @ candidates.T < thresholds[:, None])
    else:
        rows, columns = np.nonzero(active_mask)
        upper_bounds = _score_pairs(_inner_products, queries, candidates, rows, columns)
        active_mask[rows, columns] = ~(upper_bounds < thresholds[rows])


def _score_pairs(
    score_fn, left, right, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Score the given pairs in chunks so that the gathered vectors fit in the CPU cache."""
    scores = np.empty(len(rows), left.dtype)
    chunk_size = max(_ELEMENTS_PER_CHUNK // left.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = score_fn(
            left.take(rows[chunk], 0), right.take(columns[chunk], 0)
        )
    return scores


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _negative_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return -_inner_products(left - right, left - right)


def _select_top_k(
    rows: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the top `k` pairs per query, updating `thresholds` in place to the k-th best score."""
    order = np.lexsort((candidate_ids, -scores, rows))
    rows = rows[order]
    candidate_ids = candidate_ids[order]
    scores = scores[order]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    thresholds[rows[ranks == k]] = scores[ranks == k]
    return rows[ranks <= k], candidate_ids[ranks <= k], scores[ranks <= k]
