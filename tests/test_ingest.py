import json
from dataclasses import replace
from datetime import timedelta

import pytest

from tempolake.ingest import queries
from tempolake.ingest.reconcile import evaluate_lookback_windows
from tempolake.ingest.snapshots import SnapshotCapture
from tempolake.ingest.typed_copy import typed_copy
from tempolake.model import LANDING, PLAYS
from tempolake.sources.changes import FrameSource
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame
from tests.helpers import (
    Interrupted,
    at,
    as_multiset,
    interrupt,
)

SCHEMA = "id BIGINT, changed TIMESTAMP_NTZ"
NOON = at("2026-01-05 12:00:00.000001")
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


@pytest.fixture
def source(spark):
    return lambda *rows: FrameSource(literal_frame(spark, rows, SCHEMA))


def test_typed_copy_accepts_or_rejects_every_row(spark, lake, folders):
    landing_df = Dataset(spark, folders["odd"]).read(LANDING)
    accepted, rejected = typed_copy(lake, "landing", landing_df, PLAYS.schema, {})
    rejected_rows = as_multiset(rejected.read(landing_df.schema).drop("play_tags"))
    assert rejected_rows and rejected_rows <= as_multiset(landing_df.drop("play_tags"))
    assert (
        accepted.read(PLAYS.schema).count() + rejected_rows.total()
        == landing_df.count()
    )


def test_source_table_load_is_idempotent(spark, lake, folders):
    first_load = as_multiset(queries.source_table_load(spark, folders["odd"], lake))
    assert (
        as_multiset(queries.source_table_load(spark, folders["odd"], lake))
        == first_load
    )


def test_lookback_excludes_duplicate_and_unchanged_rows(spark):
    first_load = [(1, NOON, 1), (2, NOON - HOUR, 1)]
    second_load = [(key, NOON - HOUR, 2) for key in (2, 3, 3)] + [
        (4, NOON - 9 * HOUR, 2)
    ]
    changes_df = literal_frame(
        spark, first_load + second_load, f"{SCHEMA}, load_no INT"
    )
    assert as_multiset(
        evaluate_lookback_windows(changes_df, "changed", [1, 2])
    ) == as_multiset([(1, 2, 0, 1), (2, 2, 1, 2)])


def test_interrupted_capture_records_each_change_exactly_once(spark, lake):
    def make_snapshot(*rows):
        return literal_frame(spark, rows, "id INT, name STRING")

    capture, failing_capture = (
        SnapshotCapture(lake, "people", ["id"]) for _ in range(2)
    )
    capture.capture(make_snapshot((1, "a"), (1, "a"), (2, "b")))
    original_merge = failing_capture._state.merge
    failing_capture._state.merge = lambda batch_id, df: (
        interrupt() if batch_id == 2 else original_merge(batch_id, df)
    )
    with pytest.raises(Interrupted):
        failing_capture.capture(make_snapshot((1, None)))
    for _ in range(2):
        capture.capture(make_snapshot((1, None), (2, "back")))
    assert as_multiset(capture.changes.read().filter("load_no > 1")) == as_multiset(
        [(2, 1, "update", None), (2, 2, "delete", "b"), (3, 2, "insert", "back")]
    )
