"""Recommend tracks that a listener hasn't heard yet but is likely to play.

The model is a smoothed Markov chain over tracks, with no transitions pruned. A track's score for a
listener is its recent popularity plus its probability of following one of the listener's plays.

The top-k is exact, without joining listeners to the full catalog or to all successors of a popular
track. Successors and popular tracks are scanned in descending order, to a greater depth each pass.
A listener is resolved once the unscanned tail can no longer move any track into their top-k.

The first pass processes listeners in blocks. Unresolved listeners, and those with too many tracks
for one task, fall back to joins that distribute even a single listener across the cluster.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    datediff,
    desc,
    expr,
    inline,
    lit,
    to_date,
)

from tempolake.analytics.transitions import (
    prepare_listening_events,
    extract_track_transitions,
)
from tempolake.learning.shortlists import ROUNDING, UNITS, generate_candidates
from tempolake.operators.joins import join_dimension, lookup
from tempolake.operators.narrowing import prefilter_by_keys
from tempolake.operators.numbering import repeat_rows, with_global_row_number
from tempolake.operators.partitioning import repartition_by_size
from tempolake.operators.ranking import top_k_per_group
from tempolake.parallel import run_in_parallel
from tempolake.scratch import materialize

# Transition probability = (count - discount) / (the track's outgoing transition count + prior).
COUNT_DISCOUNT = 0.75
PRIOR_TRANSITIONS = 10
# Half-life of a listener's contribution to a track's popularity, measured from their last play.
HALF_LIFE_DAYS = 7
# Search depth of the first pass, and the multiplier applied for each later pass.
FIRST_DEPTH, DEPTH_GROWTH = 32, 16
# Each pass expands the transitions with a probability of at least MIN_PROBABILITY / depth.
MIN_PROBABILITY = 1 / 16

_USER_TRACK_KEY = ["user_id", "next_track_id"]


def recommend(plays: DataFrame, cutoff: date, size: int = 10) -> DataFrame:
    """Return the top `size` unheard tracks per listener, using only plays before `cutoff`."""
    train_df = prepare_listening_events(
        plays.filter(to_date("stream_timestamp") < cutoff)
    )
    history, transitions = run_in_parallel(
        plays.sparkSession,
        lambda: _build_listening_history(train_df, cutoff),
        lambda: _compute_transition_probabilities(train_df),
    )
    popularity = materialize(_rank_by_popularity(history))
    depth = FIRST_DEPTH
    scored, unresolved = _score_in_blocks(history, transitions, popularity, size, depth)
    pass_scores = [scored]
    while not unresolved.isEmpty():
        history = materialize(lookup(history, unresolved, "user_id"))
        depth = depth * DEPTH_GROWTH
        reachable = prefilter_by_keys(transitions, history.select("track_id"))
        scored, unresolved = _score_to_depth(
            _add_play_shares(history), reachable, popularity, size, depth
        )
        pass_scores.append(scored)
    order_by = [desc("score"), "track_id"]
    top_k_dfs = (
        top_k_per_group(scored, ["user_id"], order_by, size) for scored in pass_scores
    )
    return reduce(DataFrame.union, top_k_dfs).select(
        "user_id", "rank", "track_id", "score"
    )


def _score_in_blocks(
    history: DataFrame,
    transitions: DataFrame,
    popularity: DataFrame,
    size: int,
    depth: int,
) -> tuple[DataFrame, DataFrame]:
    """Score like `_score_to_depth`, without materializing every listener-successor pair."""
    is_tail = _is_tail_transition(depth)
    join_keys = ["track_id", "next_track_id"]
    candidates, unresolved = generate_candidates(
        history, transitions, is_tail, popularity, size, size + 2 * depth
    )
    num_candidates, num_lookups = (
        n or 0 for n in candidates.agg(count("*"), F.sum("routes")).first()
    )
    sources = inline(arrays_zip("tracks", "shares")).alias("track_id", "share")
    total_rows = num_lookups + transitions.count()
    lookups = repartition_by_size(
        candidates.select(*_USER_TRACK_KEY, sources), total_rows, *join_keys
    )
    tail = repartition_by_size(transitions.filter(is_tail), total_rows, *join_keys)
    tail_scores = lookups.join(tail.hint("shuffle_hash"), join_keys).select(
        *_USER_TRACK_KEY, _transition_contribution()
    )
    base_scores = lookup(
        candidates.select(*_USER_TRACK_KEY, "pull"),
        popularity.drop("position"),
        "next_track_id",
    )
    partial_scores = base_scores.unionByName(tail_scores, allowMissingColumns=True)
    return (
        _sum_partial_scores(
            repartition_by_size(partial_scores, num_candidates, "user_id")
        ),
        unresolved,
    )


def _score_to_depth(
    history: DataFrame,
    transitions: DataFrame,
    popularity: DataFrame,
    size: int,
    depth: int,
) -> tuple[DataFrame, DataFrame]:
    """Return exact top-k candidate scores for resolved listeners, and the unresolved listeners."""
    is_tail = _is_tail_transition(depth)
    max_tail_prob = F.max("chance").alias("edge")
    tail_bounds = materialize(
        transitions.filter(is_tail).groupBy("track_id").agg(max_tail_prob)
    )
    history = materialize(lookup(history, tail_bounds, "track_id", "left"))
    listeners = history.groupBy("user_id").agg(
        (count("*") + size + depth).alias("positions"),
        (F.sum(col("share") * col("edge")) + ROUNDING).alias("slack"),
    )
    listeners = materialize(listeners.fillna({"slack": 0.0}))
    lower_bounds = materialize(
        _compute_score_lower_bounds(
            history, transitions.filter(~is_tail), popularity, listeners
        )
    )

    # A track not scanned in this pass scores at most the next-ranked popularity plus the slack.
    top_k = top_k_per_group(lower_bounds, ["user_id"], [desc("score")], size)
    thresholds = top_k.filter(col("rank") == size).selectExpr(
        "user_id", "score AS floor"
    )
    next_positions = listeners.withColumn("position", col("positions") + 1)
    max_unscanned_score = col("popularity") + col("slack")
    bounds = materialize(
        lookup(next_positions, popularity, "position", "left")
        .join(thresholds, "user_id", "left")
        .select(
            "user_id",
            "floor",
            "slack",
            (max_unscanned_score >= col("floor")).alias("undecided"),
        )
        .fillna({"floor": 0.0, "undecided": False})
    )
    is_candidate = ~col("undecided") & (col("score") + col("slack") >= col("floor"))
    candidates = materialize(
        lookup(lower_bounds, bounds, "user_id", "left_semi", is_candidate)
    )
    scored = _complete_candidate_scores(
        candidates, history.dropna(subset="edge"), transitions.filter(is_tail)
    )
    return scored, bounds.filter("undecided").select("user_id")


def _compute_score_lower_bounds(
    history: DataFrame,
    transitions: DataFrame,
    popularity: DataFrame,
    listeners: DataFrame,
) -> DataFrame:
    """Compute lower bounds for unheard tracks that are popular or reachable via `transitions`."""
    successors = lookup(history.drop("edge"), transitions, "track_id")
    top_tracks = lookup(
        repeat_rows(listeners, col("positions"), "position"), popularity, "position"
    )
    heard_tracks = history.selectExpr(
        "user_id", "track_id AS next_track_id", "true AS is_heard"
    )
    contributions = materialize(
        successors.select(*_USER_TRACK_KEY, _transition_contribution())
        .union(top_tracks.select(*_USER_TRACK_KEY, lit(0)))
        .unionByName(heard_tracks, allowMissingColumns=True)
        .groupBy(_USER_TRACK_KEY)
        .agg(F.sum("pull").alias("pull"), count("is_heard").alias("heard"))
        .filter("heard = 0")
    )
    base_scores = lookup(contributions, popularity.drop("position"), "next_track_id")
    return base_scores.select(*_USER_TRACK_KEY, "popularity", "pull", _score())


def _complete_candidate_scores(
    candidates: DataFrame, history: DataFrame, tail_transitions: DataFrame
) -> DataFrame:
    """Add the contributions of tail transitions to each candidate's score."""
    lookups = materialize(
        lookup(candidates.select(_USER_TRACK_KEY), history.drop("edge"), "user_id")
    )
    tail = tail_transitions.select("track_id", "next_track_id", "chance").toDF(
        "start", "end", "chance"
    )
    join_condition = (col("track_id") == col("start")) & (
        col("next_track_id") == col("end")
    )
    tail_scores = join_dimension(lookups, tail, join_condition).select(
        *_USER_TRACK_KEY, _transition_contribution()
    )
    return _sum_partial_scores(
        candidates.drop("score").unionByName(tail_scores, allowMissingColumns=True)
    )


def _sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    """Aggregate partial scores into one `score` per listener and track."""
    aggs = [F.max("popularity").alias("popularity"), F.sum("pull").alias("pull")]
    scored = (
        partial_scores.groupBy(_USER_TRACK_KEY)
        .agg(*aggs)
        .select(*_USER_TRACK_KEY, _score())
    )
    return scored.withColumnRenamed("next_track_id", "track_id")


def _build_listening_history(train_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute the play count (`plays`) and recency weight (`freshness`) per listener and track."""
    age_days = datediff(lit(cutoff), F.max(to_date("stream_timestamp")))
    return materialize(
        train_df.groupBy("user_id", "track_id").agg(
            count("*").alias("plays"),
            F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("freshness"),
        )
    )


def _add_play_shares(history: DataFrame) -> DataFrame:
    """Compute each track's `share` of the listener's total plays."""
    totals = history.groupBy("user_id").agg(F.sum("plays").alias("all_plays"))
    share = expr("plays / all_plays").alias("share")
    return lookup(history, totals, "user_id").select("user_id", "track_id", share)


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Compute each track's recency-weighted share of listeners and its rank (`position`)."""
    freshness = F.sum(col("freshness").cast("decimal(27, 12)")).cast("double")
    (total,) = history.agg(freshness).first()
    shares = history.groupBy(col("track_id").alias("next_track_id")).agg(
        (freshness / (total or 1.0)).alias("popularity")
    )
    return with_global_row_number(
        shares, [desc("popularity"), "next_track_id"], "position"
    )


def _compute_transition_probabilities(train_df: DataFrame) -> DataFrame:
    """Compute the smoothed transition probability for every observed pair of tracks."""
    pair_counts = materialize(
        extract_track_transitions(train_df).groupBy("track_id", "next_track_id").count()
    )
    outgoing_counts = pair_counts.groupBy("track_id").agg(
        F.sum("count").alias("departures")
    )
    probability = (col("count") - COUNT_DISCOUNT) / (
        col("departures") + PRIOR_TRANSITIONS
    )
    transitions = lookup(pair_counts, outgoing_counts, "track_id").withColumn(
        "chance", probability
    )
    return materialize(transitions.drop("count", "departures"))


def _is_tail_transition(depth: int) -> Column:
    return col("chance") < MIN_PROBABILITY / depth


def _transition_contribution() -> Column:
    """Return a transition's score contribution in fixed point, so sums are order-independent."""
    return (col("share") * col("chance") * UNITS).cast("long").alias("pull")


def _score() -> Column:
    return (col("popularity") + col("pull") / UNITS).alias("score")
