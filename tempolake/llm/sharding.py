"""Partition a corpus into contiguous shards, minimizing the maximum shard size.

Documents with identical text form a group that is never split across shards. Groups are
concatenated in order of their minimum id. Binary search finds the smallest feasible shard
capacity, checking each candidate by greedily filling one shard after another.

The groups stay in a table. A single small job looks up the groups at many byte offsets, so each
greedy pass covers eleven levels of the binary search at the cost of one such job per shard.
Only DataFrame operations are used, and texts are not shuffled until the shards are written.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    explode,
    greatest,
    least,
    length,
    lit,
    md5,
    sequence,
    size,
    spark_partition_id,
    struct,
)

from tempolake.llm.frames import (
    typed_literal,
    create_literal_df,
    scratch_tables,
    add_prefix_sums,
)
from tempolake.operators.joins import lookup
from tempolake.scratch import materialize

CAPACITIES_PER_PASS = 1 << 11
_NUM_BINS = 1 << 12


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return `doc_id`, `digest`, `size`, `text_crc32`, `shard` and `slot` for each input row.

    `size` is the text's UTF-8 byte length plus one for a separator. Shards and the slots within
    each are numbered consecutively from 0. Among the partitionings that minimize the maximum shard
    size, this picks one that balances bytes as evenly as the group boundaries allow.

    Null text is treated as empty, null ids sort first, and duplicate rows each get their own slot.
    If there are fewer groups than shards, some shards are empty. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = _text_to_bytes(col("text"))
    rows = docs.select(
        col("doc_id").cast("long"),
        md5(text_bytes).alias("digest"),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        spark_partition_id().alias("origin"),
    )
    with scratch_tables(docs.sparkSession) as store:
        rows = store(rows)
        first_ids = store(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
        # The last two keys let the sort spread skewed groups and duplicate rows across tasks.
        sort_keys = ["first_id", "digest", "doc_id", "origin"]
        with_offsets = add_prefix_sums(
            lookup(rows, first_ids, "digest"),
            sort_keys,
            start=col("size"),
            position=lit(1),
        )
        with_offsets = materialize(with_offsets)
        groups = with_offsets.groupBy("digest").agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("size")).alias("end"),
            F.min("position").alias("position"),
        )
        layout = _ShardLayout(
            store(groups.drop("digest").sortWithinPartitions("start"))
        )
        shard_starts = layout.cuts(num_shards)
        first_groups = layout.groups_at(shard_starts)
    row_offsets = [
        first_groups[start]["position"] if start in first_groups else 0
        for start in shard_starts
    ]
    preceding_starts = F.filter(
        typed_literal(shard_starts, "ARRAY<BIGINT>"), lambda x: x <= col("start")
    )
    slot = col("position") - typed_literal(row_offsets, "ARRAY<BIGINT>")[col("shard")]
    return with_offsets.withColumn("shard", size(preceding_starts) - 1).select(
        "doc_id", "digest", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write all rows as Parquet to a new folder, partitioned by `shard` and sorted by slot.

    Large shards are written by multiple tasks, and their file names sort in slot order. Any
    existing `shard` column is overwritten.
    """
    assignments = assign_shards(docs, num_shards).groupBy("digest")
    assignments = materialize(
        assignments.agg(F.min("shard").alias("shard"), F.min("slot").alias("slot"))
    )
    digest = md5(_text_to_bytes(col("text"))).alias("digest")
    rows = lookup(
        docs.drop("shard").select(struct("*").alias("row"), digest),
        assignments,
        "digest",
    )
    sorted_rows = rows.orderBy("shard", "slot", "row.doc_id").select("row.*", "shard")
    sorted_rows.write.partitionBy("shard").parquet(folder)


def _text_to_bytes(text: Column) -> Column:
    return coalesce(text.cast("string"), lit("")).cast("binary")


class _ShardLayout:
    """Computes shard boundaries from groups whose byte ranges `[start, end)` cover `[0, total)`."""

    def __init__(self, groups: DataFrame):
        self._groups = groups
        total, largest = groups.agg(
            F.max("end"), F.max(col("end") - col("start"))
        ).collect()[0]
        self.total = total or 0
        self._largest = largest or 0

    def cuts(self, num_shards: int) -> list[int]:
        """Return the starting byte offset of each shard."""
        capacity, earliest_starts = self._smallest_capacity(num_shards)
        shard_starts = [0]
        for shard in range(1, num_shards):
            prev_start = shard_starts[-1]
            target = prev_start + (self.total - prev_start) // (num_shards - shard + 1)
            group = self.groups_at([target]).get(
                target, {"start": target, "end": target}
            )
            bounds = [group["start"], group["end"]]
            candidates = [
                bound for bound in bounds if prev_start < bound <= prev_start + capacity
            ]
            nearest = min(
                candidates, key=lambda bound: abs(bound - target), default=prev_start
            )
            shard_starts.append(max(nearest, earliest_starts[shard]))
        return shard_starts

    def groups_at(self, offsets: Iterable[int]) -> dict:
        """Map each byte offset to its group. Binning turns the range join into an equi-join."""
        offsets = sorted({offset for offset in offsets if 0 <= offset < self.total})
        if not offsets:
            return {}
        low, high = offsets[0], offsets[-1]
        bin_width = (high - low) // _NUM_BINS + 1

        def to_bin(offset: Column) -> Column:
            return call_function("div", offset - low, lit(bin_width))

        records = [
            {"place": offset, "bin": (offset - low) // bin_width} for offset in offsets
        ]
        offsets_df = create_literal_df(
            self._groups.sparkSession, records, "place BIGINT, bin BIGINT"
        )
        start, last = col("start"), col("end") - 1
        bins = sequence(
            to_bin(greatest(start, lit(low))), to_bin(least(last, lit(high)))
        )
        matched_groups = (
            self._groups.filter((start <= high) & (col("end") > low))
            .withColumn("bin", explode(bins))
            .join(broadcast(offsets_df), "bin")
            .filter(col("place").between(start, last))
        )
        return {group["place"]: group for group in matched_groups.collect()}

    def _smallest_capacity(self, num_shards: int) -> tuple[int, list[int]]:
        """Return the minimum feasible capacity and each shard's earliest start offset under it."""
        low = max(self._largest, -(-self.total // num_shards))
        high = -(-self.total // num_shards) + self._largest
        while True:
            stride = (high - low) // CAPACITIES_PER_PASS + 1
            starts_by_capacity = self._fill_greedily(
                range(high, low - 1, -stride), num_shards
            )
            high = min(
                capacity
                for capacity, starts in starts_by_capacity.items()
                if starts[0] == 0
            )
            low = max(low, high - stride + 1)
            if low == high:
                return high, starts_by_capacity[high]

    def _fill_greedily(
        self, capacities: Iterable[int], num_shards: int
    ) -> dict[int, list[int]]:
        """Fill shards from last to first. A capacity is feasible if the first shard starts at 0."""
        starts_by_capacity = {capacity: [self.total] for capacity in capacities}
        for _ in range(num_shards):
            groups = self.groups_at(
                starts[0] - capacity - 1
                for capacity, starts in starts_by_capacity.items()
            )
            for capacity, starts in starts_by_capacity.items():
                overflow_group = groups.get(starts[0] - capacity - 1)
                starts.insert(0, overflow_group["end"] if overflow_group else 0)
        return starts_by_capacity
