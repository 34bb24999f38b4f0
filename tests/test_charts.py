from tempolake.analytics import charts
from tempolake.gold.kpis import chart
from tempolake.operators import partitioning
from tempolake.scratch import materialize
from tests.helpers import as_multiset, largest_task_share


def test_artist_aggregation_limits_rows_per_task(spark, monkeypatch):
    num_rows = 400 * spark.sparkContext.defaultParallelism
    max_task_rows = []

    def spy_chart(counts_df, *args):
        max_task_rows.append(largest_task_share(counts_df) * num_rows)
        return chart(counts_df, *args)

    monkeypatch.setattr(charts, "chart", spy_chart)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    ids_df = spark.range(num_rows)
    top_artists_df = charts.rank_artists_by_country(
        ids_df.selectExpr("id AS user_id", "id AS track_id"),
        materialize(ids_df.selectExpr("id AS user_id", "string(NULL) AS country")),
        ids_df.selectExpr("id AS track_id", "id AS artist_id"),
        ids_df.selectExpr("id AS artist_id", "string(id) AS artist_name"),
    )
    assert as_multiset(top_artists_df) == as_multiset(
        (None, n, str(n), 1, 1, n + 1) for n in range(5)
    )
    assert max(max_task_rows) < 200
