"""Top-k candidate generation for recommendations, processed in blocks of listeners.

Each block receives a track's successor list once, regardless of how many of its listeners heard
that track. Score contributions are aggregated within the task, so the much larger set of
listener-successor pairs is never shuffled or persisted.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from tempolake.operators.joins import lookup
from tempolake.operators.partitioning import estimate_num_partitions
from tempolake.scratch import materialize

# Fixed-point scale for contributions, and a bound tolerance well above any rounding error.
UNITS, ROUNDING = 1e17, 1e-9
# Listeners with more tracks, or more partially scored candidates per top-k slot, stay unresolved.
MAX_TRACKS, MAX_CONTENDERS_PER_PLACE = 5000, 16
# Tasks receive the popularity of this many top tracks. The last is an upper bound for all others.
CHART_LENGTH = 10_000

_CONTRIBUTIONS_PER_BATCH = 200_000
# Outweighs all contributions, so the sum is negative for any track the listener has heard.
_HEARD_SENTINEL = -(1 << 62)


def generate_candidates(
    history: DataFrame,
    transitions: DataFrame,
    is_tail: Column,
    popularity: DataFrame,
    size: int,
    num_exact: int,
) -> tuple[DataFrame, DataFrame]:
    """Return top-`size` candidates for resolved listeners, and the unresolved listeners.

    The transition contribution (`pull`) is exact for the `num_exact` most popular tracks. Other
    candidates still lack the contributions of tail transitions from the source tracks in `tracks`,
    whose shares of the listener's plays are in `shares`.
    """
    top_tracks_df = popularity.filter(
        col("position") <= max(CHART_LENGTH, num_exact + 1)
    )
    top_tracks = top_tracks_df.toArrow().sort_by("position")
    is_tail &= ~col("next_track_id").isin(
        top_tracks["next_track_id"][:num_exact].to_pylist()
    )
    track_counts = history.groupBy("user_id").count()
    heavy_users = materialize(
        track_counts.filter(col("count") > MAX_TRACKS).select("user_id")
    )

    num_blocks = estimate_num_partitions(history.sparkSession, history.count())
    block_id = pmod(F.hash("user_id"), lit(num_blocks)).alias("block")
    eligible_history = lookup(history, heavy_users, "user_id", "left_anti")
    track_blocks = (
        eligible_history.select(block_id, "track_id")
        .groupBy("track_id")
        .agg(collect_set("block"))
    )
    successors = (
        _build_successor_lists(transitions, is_tail)
        .join(track_blocks.toDF("track_id", "blocks").hint("merge"), "track_id")
        .select(
            explode("blocks").alias("for_block"),
            "track_id",
            "targets",
            "chances",
            "edge",
        )
    )
    eligible_history = eligible_history.select(block_id, "user_id", "track_id", "plays")

    user_type, track_type = (
        dict(history.dtypes)[name] for name in ("user_id", "track_id")
    )
    schema = (
        f"user_id {user_type}, next_track_id {track_type}, pull BIGINT, "
        f"routes BIGINT, tracks ARRAY<{track_type}>, shares ARRAY<DOUBLE>"
    )
    candidates = materialize(
        eligible_history.repartitionById(num_blocks, "block")
        .groupBy("block")
        .cogroup(
            successors.repartitionById(num_blocks, "for_block").groupBy("for_block")
        )
        .applyInArrow(
            lambda left, right: _generate_block_candidates(
                left, right, top_tracks, size, num_exact
            ),
            schema,
        )
    )
    unresolved = (
        candidates.filter("next_track_id IS NULL").select("user_id").union(heavy_users)
    )
    return candidates.filter("next_track_id IS NOT NULL"), materialize(unresolved)


def _build_successor_lists(transitions: DataFrame, is_tail: Column) -> DataFrame:
    """Collect each track's non-tail successors and its maximum tail probability (`edge`)."""
    successors = sort_array(
        collect_list(when(~is_tail, struct("chance", "next_track_id")))
    )
    max_tail_prob = F.max(when(is_tail, col("chance")).otherwise(0.0))
    by_track = transitions.repartition("track_id").groupBy("track_id")
    return by_track.agg(
        successors.alias("list"), max_tail_prob.alias("edge")
    ).selectExpr(
        "track_id", "list.next_track_id AS targets", "list.chance AS chances", "edge"
    )


@dataclass(frozen=True)
class _ScoreBounds:
    """Prunes candidates by score bounds. Tracks are indexed from 0, top tracks first by rank."""

    popularity: np.ndarray
    size: int
    hits: int

    def contenders(
        self, user: np.ndarray, track: np.ndarray, pull: np.ndarray, slack: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that may reach the top-k, excluding unresolved listeners."""
        has_popularity = track < len(self.popularity)
        upper_bound = self.popularity.take(track, mode="clip") + pull / UNITS
        lower_bound = np.where(has_popularity, upper_bound, pull / UNITS)
        # A track absent from the pairs scores at most the next-ranked popularity plus the slack.
        covers_catalog = len(self.popularity) <= self.hits
        max_unscanned_score = slack + (
            -np.inf if covers_catalog else self.popularity[self.hits] + ROUNDING
        )

        top_rows = np.flatnonzero(lower_bound > max_unscanned_score[user])
        top_rows = top_rows[np.lexsort((-lower_bound[top_rows], user[top_rows]))]
        counts = np.bincount(user[top_rows], minlength=len(slack))
        threshold = np.full(len(slack), 0.0 if covers_catalog else np.inf)
        has_top_k = counts >= self.size
        threshold[has_top_k] = lower_bound[
            top_rows[_lengths_to_offsets(counts)[:-1][has_top_k] + self.size - 1]
        ]

        is_partial = track >= self.hits
        is_candidate = (
            upper_bound + is_partial * slack[user] + ROUNDING >= threshold[user]
        )
        partial_counts = np.bincount(
            user[is_candidate & is_partial], minlength=len(slack)
        )
        return (
            is_candidate
            & (partial_counts <= MAX_CONTENDERS_PER_PLACE * self.size)[user]
        )


def _generate_block_candidates(
    history: pa.Table,
    successors: pa.Table,
    top_tracks: pa.Table,
    size: int,
    num_exact: int,
) -> pa.Table:
    """Return one block's candidates, plus a row with a null track for each unresolved listener."""
    history = history.sort_by("user_id")
    bounds = _ScoreBounds(top_tracks["popularity"].to_numpy(), size, num_exact)
    user_ids, (user_codes,) = _dictionary_encode(history["user_id"])
    track_ids, (top_codes, heard_codes, target_codes) = _dictionary_encode(
        top_tracks["next_track_id"],
        history["track_id"],
        pc.list_flatten(successors["targets"]),
    )
    plays = history["plays"].to_numpy()
    probs = pc.list_flatten(successors["chances"]).to_numpy()
    shares = plays / np.bincount(user_codes, plays)[user_codes]

    # Tracks with no successors map to index -1, an empty list appended at the end.
    list_indices = (
        pc.index_in(history["track_id"], successors["track_id"])
        .fill_null(-1)
        .to_numpy()
    )
    lengths = np.append(pc.list_value_length(successors["targets"]).to_numpy(), 0)
    starts, lengths = _lengths_to_offsets(lengths)[list_indices], lengths[list_indices]
    tail_bounds = np.append(successors["edge"].to_numpy(), 0.0)[list_indices]
    slack = np.bincount(user_codes, shares * tail_bounds)
    user_offsets = _lengths_to_offsets(np.bincount(user_codes))

    def generate_batch_candidates(start: int, end: int) -> np.ndarray:
        rows = slice(user_offsets[start], user_offsets[end])
        num_tracks = len(track_ids)
        indices = _concat_ranges(starts[rows], lengths[rows])
        key_base = user_codes[rows] * num_tracks
        top_keys = np.add.outer(
            np.arange(start, end) * num_tracks, top_codes[:num_exact]
        ).ravel()
        contributions = (
            shares[rows].repeat(lengths[rows]) * probs[indices] * UNITS
        ).astype(np.int64)
        pair_keys, totals = _sum_by_key(
            np.r_[
                key_base.repeat(lengths[rows]) + target_codes[indices],
                key_base + heard_codes[rows],
                top_keys,
            ],
            np.r_[
                contributions,
                np.full_like(key_base, _HEARD_SENTINEL),
                np.zeros_like(top_keys),
            ],
        )
        (user, track), totals = (
            np.divmod(pair_keys[totals >= 0], num_tracks),
            totals[totals >= 0],
        )
        is_candidate = bounds.contenders(user - start, track, totals, slack[start:end])
        return np.stack([user[is_candidate], track[is_candidate], totals[is_candidate]])

    contribution_offsets = _lengths_to_offsets(lengths)[
        user_offsets[:-1]
    ] + num_exact * np.arange(len(user_ids))
    batch_boundaries = [
        *np.unique(contribution_offsets // _CONTRIBUTIONS_PER_BATCH, return_index=True)[
            1
        ],
        len(user_ids),
    ]
    user, track, totals = np.hstack(
        [generate_batch_candidates(*batch) for batch in pairwise(batch_boundaries)]
    )

    tail_rows = np.flatnonzero(tail_bounds)
    tail_counts = np.bincount(user_codes[tail_rows], minlength=len(user_ids))
    source_counts = np.where(track < num_exact, 0, tail_counts[user])
    source_rows = tail_rows[
        _concat_ranges(_lengths_to_offsets(tail_counts)[user], source_counts)
    ]
    candidates = {
        "user_id": user_ids.take(user),
        "next_track_id": track_ids.take(track),
        "pull": totals,
        "routes": source_counts,
        "tracks": pa.ListArray.from_arrays(
            _lengths_to_offsets(source_counts), track_ids.take(heard_codes[source_rows])
        ),
        "shares": pa.ListArray.from_arrays(
            _lengths_to_offsets(source_counts), shares[source_rows]
        ),
    }
    unresolved = {
        "user_id": user_ids.filter(np.bincount(user, minlength=len(user_ids)) == 0)
    }
    return pa.concat_tables(
        [pa.table(candidates), pa.table(unresolved)], promote_options="default"
    )


def _dictionary_encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary in first-seen order, and each column's indices into it."""
    chunks = [
        chunk.cast(columns[0].type) for column in columns for chunk in column.chunks
    ]
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    ends = np.cumsum([len(column) for column in columns])
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy().astype(np.int64), ends[:-1]
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = _lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])
