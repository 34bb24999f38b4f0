from datetime import date

from tempolake.analytics.engagement import compute_growth_accounting
from tempolake.sources.literal import literal_frame
from tests.helpers import at, as_multiset


def test_listeners_churn_in_week_with_no_plays(spark):
    first_week = at("2026-01-05")
    third_week = at("2026-01-19")
    rows = [(1, first_week), (2, first_week), (1, third_week), (3, third_week)]
    plays_df = literal_frame(spark, rows, "user_id INT, stream_timestamp TIMESTAMP_NTZ")
    assert as_multiset(compute_growth_accounting(plays_df)) == as_multiset(
        [
            (date(2026, 1, 5), 2, 2, 0, 0, 0),
            (date(2026, 1, 12), 0, 0, 0, 0, 2),
            (date(2026, 1, 19), 2, 1, 0, 1, 0),
        ]
    )
