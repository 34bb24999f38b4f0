from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest

from tempolake.learning import shortlists
from tempolake.learning.recommendations import recommend
from tempolake.sources.literal import literal_frame
from tests.helpers import at, as_multiset, count_parquet_rows

LISTENERS, CUTOFF = 300, date(2025, 11, 1)


@pytest.fixture(scope="module")
def plays(spark):
    """Generate one synthetic eight-play session per listener, skewed toward a few tracks."""
    rng, start = Random(0), at("2025-10-20 12:00")
    rows = [
        (n, n // 8, int(200 ** rng.random()), start + timedelta(minutes=n))
        for n in range(8 * LISTENERS)
    ]
    schema = "stream_id BIGINT, user_id BIGINT, track_id BIGINT, stream_timestamp TIMESTAMP_NTZ"
    return literal_frame(spark, rows, schema)


def test_candidates_are_pruned_before_checkpointing(spark, plays):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("*"))
    assert recommend(plays, CUTOFF).count() == 10 * LISTENERS
    row_counts = [
        count_parquet_rows(path.glob("*.parquet"))
        for path in set(checkpoint_dir.glob("*")) - dirs_before
    ]
    assert max(row_counts) < 20 * LISTENERS


def test_block_scoring_matches_join_scoring(plays, monkeypatch):
    monkeypatch.setattr(shortlists, "CHART_LENGTH", 1)
    block_scores = as_multiset(recommend(plays, CUTOFF))
    monkeypatch.setattr(shortlists, "MAX_TRACKS", 0)
    assert block_scores == as_multiset(recommend(plays, CUTOFF))
