"""Tests for physical plan properties that determine scalability on large, skewed tables."""

import pytest

from tempolake.analytics import queries as analytics
from tempolake.gold import kpis
from tempolake.gold import queries as gold
from tempolake.model import PLAYS
from tempolake.quality import queries as quality
from tempolake.sources.changes import FrameSource
from tempolake.sources.dataset import Dataset
from tests.helpers import final_plan


def test_partial_deduplication_runs_before_shuffle(spark, folders):
    assert "row_number(), 1, Partial" in final_plan(
        Dataset(spark, folders["small"]).plays()
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folders):
    plays_df = Dataset(spark, folders["small"]).read(PLAYS)
    changes_df = FrameSource(plays_df).changes("stream_timestamp", "2026-01-01")
    assert "GreaterThan(stream_timestamp" in final_plan(changes_df)
    assert "In(track_id, [46,5])" in final_plan(
        gold.key_history(spark, folders["small"])
    )
    read_schema = "ReadSchema: struct<listen_duration:int,device_type:string>"
    assert read_schema in final_plan(kpis.mean_listen_by_device(plays_df))


@pytest.mark.parametrize(
    "query",
    [
        analytics.rolling_active_users,
        analytics.daily_subscribers,
        analytics.weekly_chart_movement,
        analytics.next_tracks,
        analytics.approx_genre_overlap,
        gold.dimension_as_of,
        gold.star_join_point_in_time,
        quality.validate_emails,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, folders, query):
    plan = final_plan(query(spark, folders["small"]))
    for operator in (
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "EvalPython",
        "InPandas",
    ):
        assert operator not in plan
