import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from tempolake.analytics.queries import track_influence
from tempolake.operators import graph
from tempolake.operators.graph import connected_components, pagerank
from tempolake.scratch import materialize
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset, fetch_latest_plays


def reference_pagerank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        inflow = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            inflow[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return scores


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_track_influence_matches_reference_pagerank(spark, folders, tables):
    plays = fetch_latest_plays(folders[tables])
    plays = [play for play in plays if None not in (play["user_id"], play["track_id"])]
    weights = Counter(
        (a["track_id"], b["track_id"])
        for a, b in pairwise(sorted(plays, key=lambda play: play["user_id"]))
        if a["user_id"] == b["user_id"]
        and a["track_id"] != b["track_id"]
        and b["stream_timestamp"] - a["stream_timestamp"] <= timedelta(minutes=30)
    )
    scores = dict(track_influence(spark, folders[tables]).collect())
    assert scores == pytest.approx(reference_pagerank(weights, 20), rel=1e-10)


def test_pagerank_with_salted_hub_and_dangling_nodes(spark):
    weights = {(0, node): node for node in range(1, 30)} | {
        (1, 0): 2,
        (1, 2): 1,
        (40, 1): 5,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = literal_frame(spark, rows, "source INT, target INT, weight INT")
    scores = dict(pagerank(edges_df, iterations=3, edges_per_lane=4).collect())
    assert scores == pytest.approx(reference_pagerank(weights, 3), rel=1e-10)


def test_pagerank_materializes_every_fifth_iteration_and_tolerates_cache_eviction(
    spark, monkeypatch
):
    materialized_columns = []

    def clear_cache_and_materialize(df):
        materialized_columns.append(df.columns)
        spark.catalog.clearCache()
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", clear_cache_and_materialize)
    weights = {(0, 1): 1, (1, 2): 3, (1, 0): 1, (3, 1): 2}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = pagerank(
        literal_frame(spark, rows, "source INT, target INT, weight INT"), 7
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_pagerank(weights, 7), rel=1e-10
    )
    assert sum("inflow" in columns for columns in materialized_columns) == 2


def test_connected_components_with_long_chain_hub_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    hub = range(1000, 1050)
    cycle = [2002, 2000, 2001, 2002, 2002]
    rows = [
        *pairwise(chain),
        *((hub[-1], node) for node in hub),
        *pairwise(cycle),
        (5000, 5000),
    ]
    result_df = connected_components(
        literal_frame(spark, rows, "source INT, target INT")
    )
    expected = {
        node: min(component) for component in (chain, hub, cycle) for node in component
    }
    assert as_multiset(result_df) == as_multiset(
        (node, min_node) for node, min_node in expected.items() if node != min_node
    )
