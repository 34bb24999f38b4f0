"""Mix sources to target weights by sampling whole documents within per-source token budgets.

Each source is repeated for as many full epochs as its target allows. Filling the remaining budget
is a subset-sum problem, solved on the source's histogram of exact document lengths rather than on
individual documents. Seeded sampling then selects the required number of documents of each length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from tempolake.llm.workers import ship_package
from tempolake.operators.joins import null_safe_join
from tempolake.scratch import materialize

# Minimum token budget reserved for the knapsack solver. The rest is allocated proportionally.
FITTED_TOKENS = 1 << 16
# Number of hash buckets used to sample the documents of each source and length.
LOTS = 256


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_targets(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Add a `target` token count computed from the `source_size` and `weight` columns.

    A budget of `volume` times the total size is allocated by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed until no cap is exceeded.
    """
    sources = materialize(sources)
    cap = max_epochs * col("source_size")
    weight = col("weight")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        total_size, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).collect()[0]
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * weight)
            )
        scale = max(scale, (volume * total_size - capped_tokens) / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies`, the number of times each row is sampled.

    `docs` must have `doc_id` and `source` columns. `size` is a row's token count and defaults to
    the word count of `text`. `weights` has a `weight` per `source`; see `compute_source_targets`
    for the allocation. `copies` never exceeds `max_epochs` and varies by at most one within a
    source. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources with no positive weight or no tokens are not
    sampled. Rows with a null or zero size are included only in full epochs of their source.
    Duplicate rows are sampled individually. The four added columns overwrite any existing ones.
    """
    plan = _build_mix_plan(docs, weights, volume, max_epochs, size, seed)
    row = col("row")
    for name in ("size", "source_size", "target", "copies"):
        row = row.withField(name, col(name))
    return plan.select(row.alias("row")).select("row.*")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row the number of times given by `plan_mix`, preserving the input columns."""
    plan = _build_mix_plan(docs, weights, volume, max_epochs, size, seed)
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to sample to reach `budget` tokens.

    Most of the budget is allocated proportionally to preserve the source's length distribution,
    reserving `FITTED_TOKENS` plus the longest document's length. A bounded knapsack over the
    remaining documents fills the reserve as closely as possible, preferring the lower sum on ties.
    """
    quotas = np.zeros_like(counts)
    bulk_budget = max(budget - FITTED_TOKENS - int(lengths.max(initial=0)), 0)
    fraction = bulk_budget / max(int(lengths @ counts), 1)
    deficit = 0.0
    for i in np.argsort(-lengths):
        deficit += fraction * lengths[i] * counts[i]
        quotas[i] = min(
            max(round(deficit / lengths[i]), 0), counts[i], bulk_budget // lengths[i]
        )
        deficit -= quotas[i] * lengths[i]
        bulk_budget -= quotas[i] * lengths[i]
    order = np.random.default_rng(seed % (1 << 64)).permutation(len(lengths))
    remaining_budget = budget - int(lengths @ quotas)
    quotas[order] += _solve_knapsack(
        lengths[order], (counts - quotas)[order], remaining_budget
    )
    return quotas


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Solve bounded subset sum by splitting each count into items of 1, 2, 4, ... documents."""
    items = []
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        remaining = min(count, 2 * budget // length)
        num_docs = 1
        while remaining:
            items.append((i, min(num_docs, remaining)))
            remaining = remaining - items[-1][1]
            num_docs = 2 * num_docs
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for item_idx, (i, num_docs) in enumerate(items):
        if reachable[budget]:
            break
        num_tokens = num_docs * lengths[i]
        new_sums = (
            np.flatnonzero(reachable[:-num_tokens] & ~reachable[num_tokens:])
            + num_tokens
        )
        reachable[new_sums], backpointers[new_sums] = True, item_idx
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros_like(counts)
    while total:
        i, num_docs = items[backpointers[total]]
        quotas[i] += num_docs
        total -= num_docs * lengths[i]
    return quotas


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    """Return each input row as a `row` struct with its mix plan columns. Rows are shuffled once."""
    size = (
        word_count(col("text")) if size is None else greatest(size, lit(0)).cast("long")
    )
    sample_hash = xxhash64(lit(seed), "doc_id")
    rows = docs.select(
        struct("*").alias("row"),
        col("source").cast("string"),
        size.alias("size"),
        sample_hash.alias("draw"),
        pmod(sample_hash, lit(LOTS)).alias("lot"),
    )
    buckets = materialize(
        rows.groupBy("source", "size", "lot").agg(F.count("*").alias("documents"))
    )
    length_counts = buckets.groupBy("source", "size").agg(
        F.sum("documents").alias("documents")
    )
    quotas = _compute_quotas(
        materialize(length_counts), weights, volume, max_epochs, seed
    )

    bucket_window = Window.partitionBy("source", "size").orderBy("lot")
    bucket_offset = F.sum("documents").over(bucket_window) - col("documents")
    bucket_key = to_json(struct("source", "size", "lot")).alias("lot")
    buckets = null_safe_join(buckets, quotas, ["source", "size"]).select(
        bucket_key,
        "source_size",
        "target",
        "epochs",
        (col("quota") - bucket_offset).alias("quota"),
    )
    row_num = row_number().over(Window.partitionBy("lot").orderBy("draw", "row.doc_id"))
    return (
        rows.select("row", "size", "draw", bucket_key)
        .join(buckets, "lot", "left")
        .withColumn("copies", col("epochs") + (row_num <= col("quota")).cast("int"))
    )


def _compute_quotas(
    length_counts: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Compute the full `epochs` and the `quota` of extra documents for each source and length.

    A source of n tokens has at most sqrt(2 n) distinct lengths, so its histogram fits in one task.
    """
    ship_package(length_counts.sparkSession)
    total_tokens = F.sum(col("size") * col("documents")).alias("source_size")
    weights = weights.filter("weight > 0").groupBy(
        col("source").cast("string").alias("source")
    )
    weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = null_safe_join(
        length_counts.groupBy("source").agg(total_tokens), weights, ["source"], "left"
    )
    targets = compute_source_targets(
        sources.fillna({"weight": 0.0}), volume, max_epochs
    ).drop("weight")

    def compute_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        sizes = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        target = histogram["target"][0].as_py()
        source_size = histogram["source_size"][0].as_py()
        epochs, budget = divmod(round(target), max(source_size, 1))
        quotas = np.zeros_like(counts)
        quotas[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], budget, seed
        )
        return (
            histogram.select(["source", "size", "source_size", "target"])
            .append_column(
                "epochs", pa.array(np.full(len(histogram), epochs, np.int32))
            )
            .append_column("quota", pa.array(quotas))
        )

    schema = "source STRING, size BIGINT, source_size BIGINT, target DOUBLE, epochs INT, quota BIGINT"
    histograms = null_safe_join(length_counts, targets, ["source"])
    return materialize(
        histograms.groupBy("source").applyInArrow(compute_source_quotas, schema)
    )
