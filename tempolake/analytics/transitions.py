"""Track-to-track transition analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc

from tempolake.functions.listening import SESSION_GAP
from tempolake.operators.graph import pagerank
from tempolake.operators.ranking import top_k_per_group
from tempolake.operators.sequences import with_previous_event
from tempolake.scratch import materialize


def prepare_listening_events(plays: DataFrame) -> DataFrame:
    """Select the event columns, drop rows with nulls, and materialize the result for reuse."""
    required_cols = ["user_id", "stream_timestamp", "stream_id", "track_id"]
    return materialize(plays.select(required_cols).dropna())


def extract_track_transitions(events: DataFrame) -> DataFrame:
    """Return each transition from `track_id` to a different `next_track_id` in a user session."""
    return (
        with_previous_event(
            events, "user_id", "stream_timestamp", "stream_id", SESSION_GAP
        )
        .select("user_id", "previous.track_id", col("track_id").alias("next_track_id"))
        .filter(col("track_id") != col("next_track_id"))
    )


def get_top_successors(transitions: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` tracks that most often follow each track, breaking ties by lowest id."""
    counts = transitions.groupBy("track_id", "next_track_id").agg(
        count("*").alias("transitions"), count_distinct("user_id").alias("listeners")
    )
    return top_k_per_group(
        counts, ["track_id"], [desc("transitions"), "next_track_id"], k
    )


def compute_pagerank(transitions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each track's PageRank `score`, weighting edges by transition count."""
    edges = transitions.groupBy(
        col("track_id").alias("source"), col("next_track_id").alias("target")
    ).agg(count("*").alias("weight"))
    return pagerank(edges, iterations).withColumnRenamed("node", "track_id")
