import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tempolake.gold import kpis, queries
from tempolake.gold.change_flow import ChangeFlow, DeleteFeed, FlowSpec
from tempolake.gold.incremental_kpis import IncrementalWeeklyKpis
from tempolake.gold.inferred_members import InferredMembers
from tempolake.gold.reports import ReconciliationCheck, Report, ReportValidationError
from tempolake.gold.tables import GOLD
from tempolake.lake import BatchLog, Lake, keyed_table
from tempolake.model import PLAY_DELETES, PLAYS, USERS
from tempolake.operators import scd
from tempolake.silver.replay import replay_into_silver
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame
from tempolake.streaming.runner import get_checkpoint_root
from tests.helpers import (
    at,
    as_multiset,
    list_data_files,
    delete_last_commit,
    interrupt,
    reopen_lake,
    count_parquet_rows,
    count_exchanged_rows,
)

CHANGE_SPEC = scd.ChangeSpec(keys=("id",), sequence_by="seq")
FLOW = FlowSpec(
    "log", "things", CHANGE_SPEC, keep_history=True, rules={"has_id": "id IS NOT NULL"}
)
SCHEMA = "id INT, seq INT, plan STRING"


def append(lake, batch_id, rows, schema=SCHEMA, table="log"):
    BatchLog(lake, "silver", table).append_batch(
        batch_id, literal_frame(lake.spark, rows, schema)
    )


def test_late_arriving_change_splits_validity_interval(lake):
    flow = ChangeFlow(lake, FLOW)
    append(
        lake, 0, [(1, 10, "a"), (1, 30, "c"), (None, 5, "no id"), (2, None, "undated")]
    )
    flow.refresh()
    append(lake, 1, [(1, 20, "b"), (1, 20, "b")])
    flow.refresh()
    delete_last_commit(get_checkpoint_root(flow.target) / "v1")
    flow.refresh()

    expected = [(1, 10, "a", 10, 20), (1, 20, "b", 20, 30), (1, 30, "c", 30, None)]
    assert as_multiset(flow.read()) == as_multiset(expected)
    assert as_multiset(flow.unsequenced.read()) == as_multiset([(2, None, "undated")])
    assert flow.staging.table.read().count() == 5
    metrics_df = flow.staging.metrics().drop("load_no")
    assert as_multiset(metrics_df) == as_multiset(
        [(0, "has_id", 3, 1, 1), (1, "has_id", 2, 0, 0)]
    )


def test_flow_resumes_from_failure_after_staging(lake):
    append(lake, 0, [(1, 10, "a")])
    failing_flow = ChangeFlow(lake, FLOW)
    failing_flow.target.merge = interrupt
    with pytest.raises(StreamingQueryException):
        failing_flow.refresh()
    append(lake, 1, [(1, 20, "b", 7)], f"{SCHEMA}, added INT")

    flow = ChangeFlow(lake, FLOW)
    flow.refresh()
    stored_df = flow.read().select("seq", "added", scd.END_AT)
    assert as_multiset(stored_df) == as_multiset([(10, None, 20), (20, 7, None)])
    assert flow.staging.table.read().count() == 2


def test_schema_evolution_preserves_existing_rows(lake):
    flow = ChangeFlow(lake, replace(FLOW, keep_history=False))
    append(lake, 0, [(1, 10, "a"), (2, 10, "b")])
    flow.refresh()
    append(
        lake, 1, [(2, 2**40, "c", 7)], "id BIGINT, seq BIGINT, plan STRING, added INT"
    )
    flow.refresh()
    assert as_multiset(flow.read()) == as_multiset(
        [(1, 10, "a", None), (2, 2**40, "c", 7)]
    )


def test_target_view_is_registered_after_restart_without_new_rows(lake):
    append(lake, 0, [(1, 10, "a")])
    ChangeFlow(lake, FLOW).refresh()
    flow = ChangeFlow(reopen_lake(lake), FLOW)
    flow.refresh()
    assert as_multiset(lake.spark.table(flow.target.view)) == as_multiset(
        [(1, 10, "a", 10, None)]
    )


def test_silver_rebuild_triggers_full_refresh(lake):
    flow = ChangeFlow(lake, FLOW)
    append(lake, 0, [(1, 10, "a", "leaked")], f"{SCHEMA}, foreign STRING")
    flow.refresh()
    BatchLog(lake, "silver", "log").start_over()
    append(lake, 0, [(1, 10, "a"), (2, 10, "b")])
    for _ in range(2):
        flow.refresh()
    assert as_multiset(flow.staging.table.read()) == as_multiset(
        [(1, 10, "a"), (2, 10, "b")]
    )
    assert as_multiset(flow.read()) == as_multiset(
        [(1, 10, "a", 10, None), (2, 10, "b", 10, None)]
    )
    assert len(flow.target.superseded()) == 1


@pytest.mark.parametrize("keep_history, untracked", [(False, None), (True, ())])
def test_out_of_order_changes_match_full_recomputation(
    any_session, keep_history, untracked
):
    lake = Lake.scratch(any_session)
    change_spec = replace(CHANGE_SPEC, untracked=untracked)
    flow_spec = FlowSpec(
        "log",
        "things",
        change_spec,
        keep_history,
        deletes=DeleteFeed("notices", "gone"),
    )
    flow = ChangeFlow(lake, flow_spec)
    rng = random.Random(5)

    def sample_rows(count, *pools):
        return [tuple(map(rng.choice, pools)) for _ in range(count)]

    for batch_id in range(3):
        append(
            lake,
            batch_id,
            sample_rows(60, [*range(25), None], range(9), ["a", "b", None]),
        )
        append(
            lake,
            batch_id,
            sample_rows(15, range(25), range(9)),
            "id INT, gone INT",
            "notices",
        )
        flow.refresh()

    changes_df, deletes_df = (
        BatchLog(lake, "silver", name).read() for name in ("log", "notices")
    )
    recompute = scd.history if keep_history else scd.current_rows
    full_log_df = scd.with_deletes(changes_df, deletes_df, change_spec, "gone")
    assert as_multiset(flow.read()) == as_multiset(recompute(full_log_df, change_spec))


def test_metrics_are_reported_per_load_within_a_batch(lake):
    flow = ChangeFlow(lake, FLOW)
    schema = f"{SCHEMA}, load_no INT"
    append(lake, 0, [(1, 10, "a", 1), (None, 10, "a", 1)], schema)
    append(lake, 1, [(2, 10, "a", 2)], schema)
    flow.refresh()
    expected = [(0, 1, "has_id", 1, 1, 1), (0, 2, "has_id", 1, 0, 0)]
    assert as_multiset(flow.staging.metrics()) == as_multiset(expected)


def test_last_fact_load_has_low_write_amplification(spark, lake, folders):
    dataset = Dataset(spark, folders["medium"])
    feeds = (PLAYS, PLAY_DELETES)
    flow = ChangeFlow(lake, replace(GOLD[PLAYS], deletes=DeleteFeed(PLAY_DELETES.name)))
    for load_no in replay_into_silver(dataset, lake, *feeds):
        files_before = list_data_files(flow.target.home)
        flow.refresh()
    input_count = sum(dataset.delivered_in(feed, load_no).count() for feed in feeds)
    assert (
        count_parquet_rows(list_data_files(flow.target.home) - files_before)
        < 1.1 * input_count
    )


def test_incremental_kpis_match_full_recomputation_with_replayed_load(
    spark, lake, folders
):
    dataset = Dataset(spark, folders["odd"])
    weekly_kpis = IncrementalWeeklyKpis(lake)
    first, second, third = dataset.load_numbers(PLAYS)
    for load_no in (first, second, second, third):
        weekly_kpis.refresh(
            load_no, *(dataset.delivered_in(table, load_no) for table in (PLAYS, USERS))
        )
    expected_df = kpis.weekly_kpis(dataset.read(PLAYS), dataset.first_delivered(USERS))
    assert as_multiset(
        weekly_kpis.table.read().select(expected_df.columns)
    ) == as_multiset(expected_df)


def test_inferred_member_is_inserted_then_resolved(spark, lake):
    members = InferredMembers(lake, "members", "id", "fact")

    def apply_load(load_no, dim_rows, facts):
        facts = literal_frame(spark, facts, "id INT, fact INT")
        members.apply(
            load_no, literal_frame(spark, dim_rows, "id INT, name STRING"), facts
        )
        return as_multiset(
            members.table.read().select("id", "name", "inferred_load", "resolved_load")
        )

    known_member = (1, "a", None, 1)
    assert apply_load(1, [(1, "a")], [(1, 10), (2, 11), (None, 12)]) == as_multiset(
        [known_member, (2, None, 1, None)]
    )
    assert apply_load(2, [(1, "changed"), (2, "b")], [(2, 13)]) == as_multiset(
        [known_member, (2, "b", 1, 2)]
    )


def test_partial_or_empty_report_does_not_replace_published_version(spark, lake):
    row_count_check = ReconciliationCheck("count(*)", expected=lambda rows: rows)
    report = Report("copy", lambda rows: rows, inputs=("rows",), check=row_count_check)
    report.publish(lake, {"rows": spark.range(2)})
    for faulty_compute in (
        lambda rows: rows.filter("id > 0"),
        lambda rows: rows.limit(0),
    ):
        with pytest.raises(ReportValidationError, match="not 5"):
            replace(report, compute=faulty_compute).publish(
                lake, {"rows": spark.range(5)}
            )
    assert as_multiset(report.read(lake)) == as_multiset([(0,), (1,)])
    expected_verdicts = [
        (1, 2, 2, 2, "published"),
        (2, 5, 4, 4, "mismatch"),
        (3, 5, 0, 0, "empty"),
    ]
    assert as_multiset(report.verdicts(lake)) == as_multiset(expected_verdicts)


def test_trailing_window_starts_at_midnight(spark):
    times = [
        (at("2024-01-30 23:00"),),
        (at("2024-01-02 00:00"),),
        (at("2024-01-01 23:59"),),
    ]
    df = literal_frame(spark, [*times, (None,)], "time TIMESTAMP_NTZ")
    assert as_multiset(kpis.filter_trailing_days(df, "time", 28)) == as_multiset(
        times[:2]
    )


@pytest.mark.parametrize(
    "query, order",
    [
        (queries.user_weekly_kpis, ["week", "subscription_type"]),
        (queries.top_tracks_per_country, ["country", "rank"]),
        (queries.avg_listen_duration_per_device, ["device_type"]),
    ],
)
def test_reports_are_sorted_with_nulls_first(spark, folders, query, order):
    rows = query(spark, folders["odd"]).collect()
    sort_keys = [[(row[name] is not None, row[name]) for name in order] for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_backfill_limits_writes_and_read_shuffle_to_changed_rows(at_scale, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_RETIRED", 0)
    flow = ChangeFlow(Lake.scratch(at_scale), FlowSpec("log", "things", CHANGE_SPEC))
    unchanged_rows = [(key, 10, None) for key in range(1, 200)]
    updated_rows = [(0, 20, "b"), (None, 20, "b")]
    initial_rows = [*unchanged_rows, (0, 10, "a"), (None, 10, "a")]
    append(flow.lake, 0, initial_rows)
    flow.refresh()
    files_before = list_data_files(flow.target.data)
    append(flow.lake, 1, [*initial_rows, *updated_rows, (900, 5, "recovered")])
    flow.refresh()

    assert as_multiset(flow.read()) == as_multiset(
        [*unchanged_rows, *updated_rows, (900, 5, "recovered")]
    )
    assert count_parquet_rows(list_data_files(flow.target.data) - files_before) == 3 + 2
    assert 0 < count_exchanged_rows(flow.read(), "Shuffle") < 20
