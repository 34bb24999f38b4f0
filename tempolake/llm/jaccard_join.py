"""Exact self-join of documents on the Jaccard similarity of their word shingles.

This is a size-aware join (based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees", 2018). It uses prefix filtering: with shingles in a global order, rarest first, two
similar sets must share a minimum number of shingles in their prefixes.

1. Deduplicate identical sets.
2. Index each small set by every two-shingle subset of its prefix. Sets sharing one are candidates.
3. Large sets have too many subsets, so index them by individual prefix shingles and require
   candidates to co-occur in enough posting lists. The size boundary is chosen by estimated cost.
4. Verify candidates against their full sets.

Near-duplicates would make steps 2 to 4 quadratic. To avoid this, documents that resemble the same
posting list head are grouped into a cluster (`family`), clusters are split into bounded-size
blocks, and the join and verification run on blocks. Document pairs are only enumerated inside a
task. When only connected components are needed, members linked to their cluster head are never
compared with each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tempolake.llm import shingle_sets as local
from tempolake.llm.frames import (
    Store,
    filter_by_ids,
    select_id_and_text,
    scratch_tables,
)
from tempolake.llm.words import lengths_to_offsets
from tempolake.llm.workers import Columns, build_list_array, map_slices
from tempolake.operators.graph import connected_components
from tempolake.operators.joins import lookup
from tempolake.operators.ranking import first_per_key
from tempolake.scratch import materialize

# Maximum number of frequent shingles tracked in the global order. Only affects performance.
MAX_COMMON_SHINGLES = 1_000_000
# Candidates must co-occur in two posting lists, plus one more per this many shingles in the set.
SHINGLES_PER_MEETING = 64
# Subset indexing is never cheaper for larger sets, so costs are only compared up to this size.
MAX_BOUNDARY = 1024
POSTINGS_PER_LANE = 1000
# Per-document overhead added to the shingle count. Limits the number of tiny documents per block.
_DOCUMENT_WEIGHT = 64

_PROFILES_SCHEMA = """doc_id BIGINT, size INT, fingerprint STRING,
    repeated ARRAY<BIGINT>, holders ARRAY<BIGINT>"""
_PREFIXES_SCHEMA = """doc_id BIGINT, size INT, fingerprint STRING, prefix ARRAY<BIGINT>,
    n_rare INT, extra_cost_of_subsets BIGINT"""
_LINKS_SCHEMA = "source BIGINT, target BIGINT, similarity DOUBLE"


@dataclass(frozen=True)
class JaccardJoin:
    """Find and deduplicate documents whose Jaccard similarity is at least `threshold`.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set contains its distinct
    n-grams of `shingle_words` words, compared by 64-bit hash. A shorter text is a single shingle.
    Null or blank text has an empty set and never matches.

    Rows with the same id are treated as one document, which has the links of all its texts. Rows
    with a null id never match. Columns other than `doc_id` and `text` are ignored.

    Sets with fewer than `boundary` shingles count as small; by default the boundary is chosen by
    estimated cost. `block_shingles` is the target block size. Neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    boundary: int | None = None
    block_shingles: int = 1 << 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs as `source` (the lower id), `target` and `similarity`.

        Documents with identical sets are represented by their lowest id. It is linked to each
        duplicate with similarity 1, and is the only one of them linked to other sets.
        """
        with scratch_tables(docs.sparkSession) as store:
            links = self._links(
                docs, store(self._profiles(docs)), store, spanning=False
            )
            id_cols = {
                "source": least("source", "target"),
                "target": greatest("source", "target"),
            }
            return materialize(links.withColumns(id_cols).distinct())

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the lowest id in the document's connected component, including its own.
        """
        with scratch_tables(docs.sparkSession) as store:
            profiles = store(self._profiles(docs))
            components = connected_components(
                self._links(docs, profiles, store, spanning=True)
            )
            return materialize(
                profiles.join(components, col("doc_id") == col("node"), "left").select(
                    "doc_id",
                    col("size").cast("long").alias("n_shingles"),
                    coalesce("component", "doc_id").alias("component_id"),
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the lowest id per component, plus all rows with a null id."""
        duplicate_ids = materialize(
            self.components(docs)
            .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
            .count()
            .filter(~col("stays") | (col("stays") & (col("count") > 1)))
        )
        unique_docs = filter_by_ids(docs, duplicate_ids, "left_anti")
        tied_ids = duplicate_ids.filter("stays")
        if tied_ids.isEmpty():
            return unique_docs
        ties = filter_by_ids(docs, tied_ids).select("doc_id", struct("*").alias("row"))
        return unique_docs.union(
            first_per_key(ties, ["doc_id"], [to_json("row")]).select("row.*")
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _links(
        self, docs: DataFrame, profiles: DataFrame, store: Store, spanning: bool
    ) -> DataFrame:
        """Return all links or, with `spanning`, a subset with the same connected components."""
        docs = select_id_and_text(docs).filter(col("doc_id").isNotNull())
        order = docs.sparkSession.sparkContext.broadcast(_build_shingle_order(profiles))
        prefixes = map_slices(
            docs, partial(self._prefixes, order), _PREFIXES_SCHEMA
        ).filter("size > 0")
        prefixes = store(first_per_key(prefixes, ["fingerprint"], ["doc_id"]))
        boundary = (
            self._cheapest_boundary(prefixes)
            if self.boundary is None
            else self.boundary
        )
        postings = _add_posting_list_heads(
            store(_prune_singleton_postings(self._postings(prefixes, boundary))), store
        )

        members = store(self._families(postings)).withColumn("settled", lit(False))
        blocks = store(self._blocks(members))
        links = _link_exact_duplicates(profiles, prefixes)
        if spanning and not blocks.filter("divided").isEmpty():
            head_links = store(
                self._verify(docs, store(_build_head_tiles(blocks)), spanning)
            )
            blocks = store(
                self._blocks(store(_mark_linked_members(members, head_links)))
            )
            links = links.union(head_links)
        tiles = store(
            _build_block_pair_tiles(
                store(self._meeting_blocks(postings, blocks, store)), blocks
            )
        )
        return links.union(store(self._verify(docs, tiles, spanning))).filter(
            "source != target"
        )

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Compute each shingle set's size and fingerprint.

        The first row of each batch also holds the batch's repeated shingles and their counts.
        """

        def profile_batch(batch: pa.RecordBatch) -> Columns:
            sets = local.build_shingle_sets(batch["text"], self.shingle_words)
            fingerprints = [local.fingerprint(shingles) for shingles in sets]
            distinct_sets = dict(zip(fingerprints, sets)).values()
            repeated_shingles, doc_freqs = local.count_repeated_shingles(
                list(distinct_sets)
            )
            offsets = lengths_to_offsets(
                [len(repeated_shingles)] + [0] * (len(batch) - 1)
            )
            return {
                "doc_id": batch["doc_id"],
                "size": [len(shingles) for shingles in sets],
                "fingerprint": fingerprints,
                "repeated": build_list_array(repeated_shingles, offsets),
                "holders": build_list_array(doc_freqs, offsets),
            }

        return map_slices(select_id_and_text(docs), profile_batch, _PROFILES_SCHEMA)

    def _prefixes(self, order: Broadcast, batch: pa.RecordBatch) -> Columns:
        sets = local.build_shingle_sets(batch["text"], self.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = -(-sizes * self._ratio.numerator // self._ratio.denominator)
        lengths = (
            sizes
            - min_overlaps
            + np.minimum(2 + sizes // SHINGLES_PER_MEETING, min_overlaps)
        )
        prefixes, prefix_freqs = zip(*map(order.value.first, sets, lengths.tolist()))
        return {
            "doc_id": batch["doc_id"],
            "size": sizes.astype(np.int32),
            "fingerprint": [local.fingerprint(shingles) for shingles in sets],
            "prefix": build_list_array(
                np.concatenate(prefixes), lengths_to_offsets(lengths)
            ),
            "n_rare": [len(freqs) - np.count_nonzero(freqs) for freqs in prefix_freqs],
            "extra_cost_of_subsets": [
                local.extra_cost_of_subsets(freqs) for freqs in prefix_freqs
            ],
        }

    def _least_overlap(self, size: Column) -> Column:
        ratio = self._ratio
        return (
            _integer_divide(size.cast("long") * ratio.numerator - 1, ratio.denominator)
            + 1
        )

    def _meetings_needed(self, size: Column) -> Column:
        """Return the minimum prefix overlap with any similar set of equal or greater size."""
        return least(
            2 + _integer_divide(size, SHINGLES_PER_MEETING), self._least_overlap(size)
        )

    def _reach(self, position: Column, n_shared: Column) -> Column:
        """Return the largest matching set size if the first `n_shared` matches end at `position`."""
        size = col("size").cast("long")
        ratio = self._ratio
        overlap = least(size, size - position + n_shared - 1)
        return (
            _integer_divide(
                overlap * (ratio.numerator + ratio.denominator), ratio.numerator
            )
            - size
        )

    def _cheapest_boundary(self, prefixes: DataFrame) -> int:
        """Return the size boundary that minimizes the total indexing and scanning cost."""
        by_size = prefixes.filter(col("size") < MAX_BOUNDARY).groupBy("size")
        extra_costs = sorted(by_size.sum("extra_cost_of_subsets").collect())
        cumulative_costs = accumulate((cost for _, cost in extra_costs), initial=0)
        return min(zip(cumulative_costs, [0, *(size + 1 for size, _ in extra_costs)]))[
            1
        ]

    def _postings(self, prefixes: DataFrame, boundary: int) -> DataFrame:
        """Index small sets by two-shingle subsets, and any that may match a large set by shingle."""
        size, position = col("size"), col("position")
        exploded_prefix = posexplode("prefix").alias("position", "key")
        may_match_large = self._reach(lit(0), lit(1)) >= boundary
        shingles = prefixes.filter(may_match_large | (self._least_overlap(size) < 2))
        shingles = shingles.select(
            "doc_id", "size", "n_rare", exploded_prefix
        ).withColumns(
            {
                "reach": self._reach(position, self._meetings_needed(size)),
                "is_subset": lit(False),
                "rare": position < col("n_rare"),
            }
        )
        preceding = posexplode(F.slice("prefix", 1, position)).alias(
            "first_position", "first"
        )
        subsets = (
            prefixes.filter(size < boundary)
            .select("*", exploded_prefix)
            .filter(position <= size - self._least_overlap(size) + 1)
            .select("*", preceding)
            .withColumns(
                {
                    "key": xxhash64("first", "key"),
                    "reach": self._reach(position, lit(2)),
                    "is_subset": lit(True),
                    "rare": col("first_position") < col("n_rare"),
                }
            )
        )
        return shingles.unionByName(subsets.select(shingles.columns)).drop("n_rare")

    def _families(self, postings: DataFrame) -> DataFrame:
        """Cluster each document (`family`) under the candidate head it co-occurs with most."""
        size_ok = (col("size") <= col("head.reach")) & (
            col("head.size") <= col("reach")
        )
        min_size = F.min(least("size", "head.size"))
        cooccurrences = postings.groupBy(
            "doc_id", col("head.doc_id").alias("head_id")
        ).agg(
            F.max("size").alias("size"),
            count_if(size_ok).alias("meetings"),
            bool_or(size_ok & col("is_subset")).alias("by_subset"),
            self._meetings_needed(min_size).alias("needed"),
        )
        is_candidate = col("by_subset") | (col("meetings") >= col("needed"))
        best_head_id = F.max(when(is_candidate, struct("meetings", "head_id")))[
            "head_id"
        ]
        return cooccurrences.groupBy("doc_id").agg(
            F.max("size").alias("size"),
            coalesce(best_head_id, col("doc_id")).alias("family"),
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each cluster into blocks, keeping members linked to its head separate."""
        members = members.withColumn("lot", xxhash64("family", "settled"))
        n_blocks = ceil(F.sum(col("size") + _DOCUMENT_WEIGHT) / self.block_shingles)
        block_counts = members.groupBy("lot").agg(
            least(n_blocks, count("*")).alias("blocks")
        )
        return lookup(members, block_counts.filter("blocks > 1"), "lot", "left").select(
            "doc_id",
            "family",
            when(col("settled"), col("family")).alias("settled_in"),
            col("blocks").isNotNull().alias("divided"),
            xxhash64("lot", pmod(xxhash64("doc_id"), col("blocks"))).alias("block"),
        )

    def _meeting_blocks(
        self, postings: DataFrame, blocks: DataFrame, store: Store
    ) -> DataFrame:
        """Return candidate block pairs (`left`, `right`), which may include self-pairs.

        Each block is indexed with the loosest size bounds of its members. Long posting lists are
        salted by `lane` to limit join skew.
        """
        block_index = store(
            postings.join(blocks, "doc_id")
            .groupBy("key", "is_subset", "lanes", "block", "settled_in")
            .agg(
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                count("*").alias("members"),
            )
        )
        left = block_index.withColumn("lane", pmod("block", "lanes")).alias("a")
        right = block_index.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        may_link = expr("""(a.block < b.block OR a.block = b.block AND a.members > 1)
            AND a.size <= b.reach AND b.size <= a.reach
            AND (a.settled_in = b.settled_in) IS NOT TRUE""")
        has_min_overlap = count("*") >= self._meetings_needed(
            F.min(least("a.size", "b.size"))
        )
        return (
            left.join(right.alias("b"), ["key", "lane"])
            .filter(may_link)
            .groupBy(col("a.block").alias("left"), col("b.block").alias("right"))
            .agg((bool_or("a.is_subset") | has_min_overlap).alias("is_candidate"))
            .filter("is_candidate")
            .select("left", "right")
        )

    def _verify(self, docs: DataFrame, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Verify the candidates in each tile by exact Jaccard similarity and return the links.

        Probe documents are compared with the tile's other documents, or with each other.
        """
        candidate_docs = filter_by_ids(docs, tiles)
        tile_docs = (
            tiles.join(candidate_docs, "doc_id")
            .groupBy("left", "right")
            .agg(collect_set(struct("probes", "doc_id", "text")).alias("docs"))
            .select(sort_array("docs", asc=False).alias("docs"))
        )

        def verify_batch(batch: pa.RecordBatch) -> Columns:
            links = {"source": [], "target": [], "similarity": []}
            is_probe, ids, texts = batch["docs"].flatten().flatten()
            is_probe = is_probe.to_pylist()
            ids = ids.to_pylist()
            sets = local.build_shingle_sets(texts, self.shingle_words)
            for start, end in pairwise(
                lengths_to_offsets(batch["docs"].value_lengths().to_numpy())
            ):
                tile_args = sets[start:end], sum(is_probe[start:end]), ratio, spanning
                for probe_idx, match_idx, similarity in local.find_similar_sets(
                    *tile_args
                ):
                    links["source"].append(ids[start + probe_idx])
                    links["target"].append(ids[start + match_idx])
                    links["similarity"].append(similarity)
            return links

        ratio = self._ratio
        text_bytes = aggregate(
            "docs",
            lit(0).cast("long"),
            lambda acc, doc: acc + octet_length(doc["text"]),
        )
        return map_slices(
            tile_docs.withColumn("text_bytes", text_bytes), verify_batch, _LINKS_SCHEMA
        )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _build_shingle_order(profiles: DataFrame) -> local.ShingleOrder:
    """Build the global shingle order from the most frequent shingles.

    A shingle's frequency is summed over the batches in which it repeats. A frequency histogram
    gives the lowest cutoff that retains at most `MAX_COMMON_SHINGLES`.
    """
    batch_freqs = profiles.select(inline(arrays_zip("repeated", "holders")))
    doc_freqs = batch_freqs.groupBy("repeated").agg(F.sum("holders").alias("holders"))
    histogram = sorted(doc_freqs.groupBy("holders").count().collect(), reverse=True)
    cumulative = zip(histogram, accumulate(n_shingles for _, n_shingles in histogram))
    cutoff = next(
        (row.holders for row, total in cumulative if total > MAX_COMMON_SHINGLES), 0
    )
    common = doc_freqs.filter(col("holders") > cutoff).toArrow().sort_by("repeated")
    return local.ShingleOrder(
        common["repeated"].to_numpy(), common["holders"].to_numpy()
    )


def _link_exact_duplicates(profiles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Link the lowest id for each shingle set to every id with an identical set."""
    targets = profiles.filter("size > 0").select(
        "fingerprint", col("doc_id").alias("target")
    )
    representatives = prefixes.select("fingerprint", col("doc_id").alias("source"))
    return lookup(targets, representatives, "fingerprint").select(
        "source", "target", lit(1.0).alias("similarity")
    )


def _prune_singleton_postings(postings: DataFrame) -> DataFrame:
    """Drop postings whose rare key occurs only once (the majority). Common keys pass through."""
    key_count = count("*").over(Window.partitionBy("key"))
    rare = (
        postings.filter("rare")
        .drop("rare")
        .withColumn("holders", key_count)
        .filter("holders > 1")
    )
    return rare.drop("holders").unionByName(postings.filter("NOT rare").drop("rare"))


def _add_posting_list_heads(postings: DataFrame, store: Store) -> DataFrame:
    """Add each posting list's salt bucket count (`lanes`) and `head`.

    The head is the set in whose prefix the key appears earliest.
    """
    list_stats = postings.groupBy("key").agg(
        count("*").alias("length"),
        F.min(struct("position", "doc_id", "size", "reach")).alias("head"),
    )
    n_salt_buckets = ceil(col("length") / POSTINGS_PER_LANE).alias("lanes")
    list_stats = store(
        list_stats.filter("length > 1").select("key", "head", n_salt_buckets)
    )
    return store(lookup(postings.drop("position"), list_stats, "key"))


def _build_head_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles that compare the head of each multi-block cluster with each of its blocks."""
    multi_block = blocks.filter("divided").withColumnsRenamed(
        {"family": "left", "block": "right"}
    )
    heads = multi_block.select("left", "right", col("left").alias("doc_id")).distinct()
    members = multi_block.select("left", "right", "doc_id", lit(False).alias("probes"))
    return members.unionByName(heads.withColumn("probes", lit(True)))


def _mark_linked_members(members: DataFrame, head_links: DataFrame) -> DataFrame:
    """Set `settled` on members with a verified link to their cluster head."""
    linked = head_links.select(
        col("target").alias("doc_id"), lit(True).alias("settled")
    )
    return (
        members.drop("settled").join(linked.distinct(), "doc_id", "left").fillna(False)
    )


def _build_block_pair_tiles(block_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand each block pair into its documents, marking those in the left block as probes."""
    exploded = block_pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    return exploded.join(blocks, "block").select(
        "left", "right", "doc_id", (col("block") == col("left")).alias("probes")
    )
