"""Iterative graph algorithms on edge DataFrames with columns `source` and `target`.

Intermediate state is checkpointed to shared storage to truncate lineage, so query plans stay small
and losing an executor only recomputes the few iterations since the last checkpoint.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tempolake.operators.joins import lookup
from tempolake.scratch import materialize

EDGES_PER_TASK = 2_000_000
ITERATIONS_PER_WRITE = 5


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_lane: int = 100_000,
) -> DataFrame:
    """Compute weighted PageRank from edges with a `weight` column, returning `node` and `score`.

    Scores are initialized uniformly and always sum to 1: a dangling node distributes its score
    across all nodes. Edges are partitioned once and are not reshuffled between iterations. The
    edges of a high-degree node are salted, and its score is replicated to each salt bucket (`lane`).
    """
    edges = materialize(edges)
    nodes = materialize(_sum_outgoing_weights(edges, edges_per_lane))
    node_count = nodes.count()
    scores = nodes.select("node", "lanes", lit(1 / max(node_count, 1)).alias("score"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    salted_edges = (
        lookup(edges.withColumnRenamed("source", "node"), nodes, "node")
        .select(
            "node",
            pmod(xxhash64("target"), col("lanes")).alias("lane"),
            "target",
            (col("weight") / col("out_weight")).alias("share"),
        )
        .repartition(max(parallelism, edges.count() // EDGES_PER_TASK), "node", "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )
    cached_dfs = []
    try:
        for remaining_iterations in reversed(range(iterations if node_count else 0)):
            contributions = _sum_incoming_contributions(nodes, scores, salted_edges)
            if remaining_iterations % ITERATIONS_PER_WRITE:
                cached_dfs.append(contributions.persist())
            else:
                contributions = materialize(contributions)
                while cached_dfs:
                    cached_dfs.pop().unpersist()
            ((total_contribution,),) = contributions.agg(F.sum("inflow")).collect()
            base_score = (1 - damping * total_contribution) / node_count
            scores = contributions.withColumn(
                "score", base_score + damping * col("inflow")
            )
    finally:
        for df in (*reversed(cached_dfs), salted_edges):
            df.unpersist()
    return scores.select("node", "score")


def _sum_outgoing_weights(edges: DataFrame, edges_per_lane: int) -> DataFrame:
    """Return each node with its total outgoing edge weight and its number of salt buckets."""
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    num_salts = greatest(ceil(count("weight") / edges_per_lane), lit(1))
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), num_salts.alias("lanes")
    )


def _sum_incoming_contributions(
    nodes: DataFrame, scores: DataFrame, edges: DataFrame
) -> DataFrame:
    """Sum the score contributions from each node's incoming edges."""
    salt = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    contributions = edges.join(
        scores.select("node", "score", salt), ["node", "lane"]
    ).select(col("target").alias("node"), (col("score") * col("share")).alias("inflow"))
    return (
        nodes.select("node", "lanes", lit(0.0).alias("inflow"))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("lanes").alias("lanes"), F.sum("inflow").alias("inflow"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest reachable node. Root nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until convergence. A path of length n takes about log(n)
    iterations, and neighbourhoods are only aggregated, never collected into lists.
    """
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    links = materialize(links.distinct())
    while True:
        observation = Observation()
        # Materialize the small-star input, which is read up to five times.
        updated_links = _small_star(materialize(_large_star(links)))
        updated_links = updated_links.observe(
            observation, count_if("moved").alias("moved")
        )
        links = materialize(updated_links).drop("moved")
        if not observation.get["moved"]:
            return links.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup(
        links, min_neighbours.withColumnRenamed("high", "low"), "low", "left"
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_reconnect = col("low") != col("lowest")
    return (
        lookup(links, min_neighbours, "high")
        .select(
            when(needs_reconnect, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | needs_reconnect).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
