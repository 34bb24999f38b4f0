"""Detect documents that contain benchmark items, even when fragmented or reordered.

A seed is an n-gram of `min_match` words. Documents and items are joined on their seeds, and pairs
with enough shared seeds are verified by greedy string tiling. Contamination depends on the fraction
of an item's words covered by tiles, regardless of where they occur in the document.

Texts are read once and never shuffled. A bounded-size Bloom filter of the benchmark seeds first
reduces each document to the words in candidate seeds. Tiles can only occur within those words, so
the result is exact and false positives only add work. The benchmark can be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from tempolake.llm.frames import filter_by_ids, select_id_and_text, scratch_tables
from tempolake.llm.tiling import find_greedy_tiles
from tempolake.llm.words import ALPHANUMERIC, Words
from tempolake.llm.workers import Columns, build_list_array, map_slices
from tempolake.operators.joins import lookup, null_safe_join
from tempolake.scratch import materialize

# Maximum number of 64-bit Bloom filter slots (16 MB). Each seed sets bits in a single slot.
MAX_FILTER_SLOTS = 1 << 21
_BIT_SHIFTS = (28, 34, 40, 46, 52, 58)

_ITEMS_SCHEMA = "item_id BIGINT, item_words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
_EXCERPTS_SCHEMA = (
    "doc_id BIGINT, words ARRAY<BIGINT>, positions ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
)
_TILINGS_SCHEMA = """doc_id BIGINT, item_id BIGINT, coverage DOUBLE,
    tiles ARRAY<STRUCT<item_word: BIGINT, doc_word: BIGINT, length: BIGINT>>"""


@dataclass(frozen=True)
class Decontaminator:
    """Detect and remove documents contaminated with benchmark items.

    `min_match` is the minimum tile length in words. `min_coverage` is the fraction of an item's
    words that must match for a document to be flagged.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, `coverage` and `tiles` for each matching document-item pair.

        `benchmark` must have an integer `item_id` and a `text` column. Words are lowercased runs of
        letters, digits and non-ASCII characters. Each tile has zero-based start offsets `item_word`
        and `doc_word`, and a `length`.

        Texts that are null, empty or shorter than `min_match` words never match. Duplicate rows
        count once, null is a valid id, and different texts with the same id are tiled separately.
        Other columns are ignored.
        """
        ratio = Fraction(str(self.min_coverage))
        min_words = expr(
            f"(size(item_words) * {ratio.numerator}L - 1) div {ratio.denominator} + 1"
        )
        items = benchmark.select(
            col("item_id").cast("long"), col("text").cast("string")
        )
        with scratch_tables(docs.sparkSession) as store:
            items = store(
                map_slices(items, self._read_items, _ITEMS_SCHEMA)
                .filter(size("seeds") > 0)
                .distinct()
                .withColumns(
                    {"item": xxhash64("item_id", "item_words"), "needed": min_words}
                )
            )
            seeds = store(self._telling_seeds(items))
            excerpts = store(self._excerpts(select_id_and_text(docs), items))
            candidates = store(
                lookup(
                    excerpts.select("excerpt", explode("seeds").alias("seed")),
                    seeds,
                    "seed",
                )
                .groupBy("excerpt", "item", "missing")
                .agg(count("*").alias("shared"))
                .filter(col("shared") * self.min_match >= col("missing"))
                .select("excerpt", "item")
            )
            pairs = lookup(candidates, items.drop("seeds"), "item")
            pairs = pairs.join(excerpts.drop("seeds"), "excerpt")
            return materialize(map_slices(pairs, self._tile, _TILINGS_SCHEMA))

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and the top match for each input row.

        The top match (`coverage`, `item_id`, `tiles`) has the highest coverage, with ties broken by
        lowest `item_id`. Clean documents have coverage 0. Rows with the same id get the same result.
        """
        sort_key = struct(
            (-col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
        )
        top_matches = (
            self.leaks(docs, benchmark)
            .groupBy("doc_id")
            .agg(count("*").alias("n_items"), F.min(sort_key).alias("worst"))
        )
        ids = select_id_and_text(docs).select("doc_id")
        return null_safe_join(ids, top_matches, ["doc_id"], "left").select(
            "doc_id",
            col("worst").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("worst.coverage", lit(0.0)).alias("coverage"),
            "worst.item_id",
            "worst.tiles",
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows whose `doc_id` is contaminated, preserving all columns."""
        return filter_by_ids(docs, self.leaks(docs, benchmark), "left_anti")

    def _read_items(self, batch: pa.RecordBatch) -> Columns:
        words = _tokenize_words(batch["text"])
        seeds, is_full_window = words.windows(self.min_match)
        starts = np.flatnonzero(is_full_window)
        return {
            "item_id": batch["item_id"],
            "item_words": build_list_array(words.hashes, words.bounds),
            "seeds": build_list_array(
                seeds[starts], np.searchsorted(starts, words.bounds)
            ),
        }

    def _telling_seeds(self, items: DataFrame) -> DataFrame:
        """Select each item's join seeds and the number of words they must cover (`missing`).

        A boilerplate phrase shared by many items would pair each of them with every document that
        contains it. To limit this fan-out, drop each item's most frequent seeds, as long as they
        cannot reach the coverage threshold on their own, and assume their words are covered.
        """
        padded = concat(
            "seeds", array_repeat(lit(None).cast("long"), self.min_match - 1)
        )
        occurrences = items.select(
            "item", "needed", posexplode(padded).alias("word", "seed")
        )
        seed_counts = occurrences.groupBy("seed").agg(count("*").alias("uses"))
        item_window = Window.partitionBy("item")
        seed_window = item_window.orderBy("word").rowsBetween(1 - self.min_match, 0)
        is_cutoff = row_number().over(item_window.orderBy(desc("word_uses"))) == col(
            "needed"
        )
        n_assumed_covered = count_if(col("word_uses") > col("most_uses")).over(
            item_window
        )
        return (
            lookup(occurrences, seed_counts, "seed", "left")
            .withColumn("word_uses", F.max("uses").over(seed_window))
            .withColumn("most_uses", when(is_cutoff, col("word_uses")))
            .withColumn("most_uses", F.max("most_uses").over(item_window))
            .withColumn("missing", col("needed") - n_assumed_covered)
            .filter(col("uses") <= col("most_uses"))
            .select("seed", "item", "missing")
        )

    def _excerpts(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Extract each document's seeds that pass the Bloom filter, with their words and positions.

        Documents with no such seeds are dropped.
        """
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_seed_bloom_filter(items)
        )

        def extract_excerpts(batch: pa.RecordBatch) -> Columns:
            words = _tokenize_words(batch["text"])
            seeds, is_full_window = words.windows(self.min_match)
            starts = _probe_bloom_filter(seeds, bloom_filter.value)
            starts = starts[is_full_window[starts]]
            word_indices = np.unique(starts[:, None] + np.arange(self.min_match))
            offsets = np.searchsorted(word_indices, words.bounds)
            positions = word_indices - np.repeat(words.bounds[:-1], np.diff(offsets))
            return {
                "doc_id": batch["doc_id"],
                "words": build_list_array(words.hashes[word_indices], offsets),
                "positions": build_list_array(positions, offsets),
                "seeds": build_list_array(
                    seeds[starts], np.searchsorted(starts, words.bounds)
                ),
            }

        return (
            map_slices(docs, extract_excerpts, _EXCERPTS_SCHEMA)
            .filter(size("seeds") > 0)
            .withColumn("seeds", array_distinct("seeds"))
            .distinct()
            .withColumn(
                "excerpt", concat_ws(":", "doc_id", xxhash64("words", "positions"))
            )
        )

    def _tile(self, batch: pa.RecordBatch) -> Columns:
        matches = {"doc_id": [], "item_id": [], "coverage": [], "tiles": []}
        for row_idx in range(len(batch)):
            (pair,) = batch.slice(row_idx, 1).to_pylist()
            doc_words, positions = [], []
            for word, position in zip(pair["words"], pair["positions"]):
                if positions and position != positions[-1] + 1:
                    doc_words.append(None)
                    positions.append(None)
                doc_words.append(word)
                positions.append(position)
            tiles = find_greedy_tiles(pair["item_words"], doc_words, self.min_match)
            n_covered = sum(tile.length for tile in tiles)
            if n_covered >= pair["needed"]:
                matches["doc_id"].append(pair["doc_id"])
                matches["item_id"].append(pair["item_id"])
                matches["coverage"].append(n_covered / len(pair["item_words"]))
                matches["tiles"].append(
                    [(word, positions[idx], length) for word, idx, length in tiles]
                )
        return matches


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC)


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds on the executors, collecting only its slots."""
    seeds = items.select(explode("seeds").alias("seed"))
    slots = np.zeros(min(4 << seeds.count().bit_length(), MAX_FILTER_SLOTS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    slot = col("seed").bitwiseAND(len(slots) - 1).alias("slot")
    slot_masks = seeds.groupBy(slot).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def _probe_bloom_filter(seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seeds = seeds.view(np.int64)
    slot_masks = slots[seeds & (len(slots) - 1)]
    indices = np.flatnonzero(slot_masks)
    for shift in _BIT_SHIFTS:
        indices = indices[
            slot_masks[indices] >> (seeds[indices] >> shift & 63) & 1 == 1
        ]
    return indices
