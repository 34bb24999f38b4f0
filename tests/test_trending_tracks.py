from tempolake.gold.kpis import chart
from tempolake.lake import BatchLog
from tempolake.model import PLAYS
from tempolake.operators import partitioning
from tempolake.sources.literal import literal_frame
from tempolake.streaming import trending_tracks
from tests.helpers import at, largest_task_share


def test_window_aggregation_bounds_rows_per_task(spark, lake, monkeypatch):
    num_tracks = 100 * spark.sparkContext.defaultParallelism
    max_task_sizes = []

    def chart_spy(counts_df, group_columns):
        max_task_sizes.append(largest_task_share(counts_df) * 7 * num_tracks)
        return chart(counts_df, group_columns)

    monkeypatch.setattr(trending_tracks, "chart", chart_spy)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)
    plays = [
        (n, 1, n, None, 30, None, at("2025-10-20 12:00"), 1) for n in range(num_tracks)
    ]
    BatchLog(lake, "silver", PLAYS.name).store_batch(
        1, literal_frame(spark, plays, PLAYS.ddl)
    )
    table = trending_tracks.TrendingTracks(lake)
    table.refresh()
    assert table.read().filter("rank = track_id + 1").count() == 7 * 5
    assert max(max_task_sizes) < 400
