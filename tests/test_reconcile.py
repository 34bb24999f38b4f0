from tempolake.model import PLAYS
from tempolake.plans.reconcile import find_keys_missing_from_gold
from tempolake.plans.refresh import PLANS, LakePlan, refresh_lake
from tempolake.sources.changes import FrameSource
from tempolake.sources.literal import literal_frame
from tests.helpers import at, as_multiset, count_exchanged_rows


def test_traces_only_keys_missing_from_gold(spark, lake):
    ingested_rows = [
        (n, 1, None, None, 30, None, at("2025-10-20 12:00"), 1)
        for n in [*range(500), None]
    ]
    skipped_rows = [(7, 1, None, None, None, None, at("2025-10-20 12:00"), 2)]
    ingested_df, source_df = (
        literal_frame(spark, rows, PLAYS.ddl)
        for rows in (ingested_rows, ingested_rows + skipped_rows)
    )
    refresh_lake(lake, lambda _: FrameSource(ingested_df), LakePlan([PLANS[PLAYS]]))
    missing_df = find_keys_missing_from_gold(lake, PLANS[PLAYS], source_df)
    assert as_multiset(missing_df) == as_multiset([(7, "source")])
    assert 0 < count_exchanged_rows(missing_df, "Shuffle") < 20
