from tempolake.operators.narrowing import matching
from tests.helpers import as_multiset, count_exchanged_rows
from tests.test_lake import Balances


def test_matching_large_key_set_broadcasts_far_fewer_rows_than_keys(spark):
    stored_df = spark.range(600_000)
    keys_df = spark.range(0, 600_000, 2)
    match_stats_df = matching(stored_df, keys_df).selectExpr("count(*)", "max(id % 2)")
    assert as_multiset(match_stats_df) == as_multiset([(300_000, 0)])
    assert 0 < count_exchanged_rows(match_stats_df, "Broadcast") < 100_000


def test_selecting_rows_for_merge_does_not_broadcast_superseded_keys(lake):
    balances = Balances(lake)
    for batch_id in range(2):
        balances.apply(batch_id, [(key, 1) for key in range(40)])
    selected_df = balances.table.in_force(lambda df: df.filter("id < 2")).select(
        "id", "amount"
    )
    assert as_multiset(selected_df) == as_multiset([(0, 2), (1, 2)])
    assert count_exchanged_rows(selected_df, "Broadcast") == 0
