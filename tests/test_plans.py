"""Tests for maintaining and querying a lake through the CLI, configured by a JSON plan."""

import json

import pyarrow.parquet as pq
import pytest

from tempolake.cli import main
from tempolake.gold.change_flow import StagedFlow
from tempolake.sources.literal import literal_frame
from tests.helpers import at, as_multiset, list_data_files, count_parquet_rows

SOURCE_SCHEMAS = {
    "users": "user_id BIGINT, subscription_type STRING, note STRING, updated_at TIMESTAMP_NTZ",
    "plays": "stream_id BIGINT, user_id INT, listen_duration INT, stream_timestamp TIMESTAMP_NTZ",
    "voided": "stream_id BIGINT, deleted_at TIMESTAMP_NTZ",
}
USERS_CONFIG = {
    "table": "users",
    "change_column": "updated_at",
    "keys": ["user_id"],
    "steps": [
        {"column": "subscription_type", "expression": "initcap(subscription_type)"},
        {"drop": ["note"]},
    ],
    "target": "dimuser",
    "history": True,
}
PLAYS_CONFIG = {
    "table": "plays",
    "change_column": "stream_timestamp",
    "keys": ["stream_id"],
    "lookback_hours": 48,
    "target": "factstream",
    "deletes": {"table": "voided", "change_column": "deleted_at"},
}
PLAN = {
    "tables": [USERS_CONFIG, PLAYS_CONFIG],
    "reports": ["user_weekly_kpis"],
    "count_once": True,
}
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    at(f"2025-10-0{day} 12:00") for day in (6, 7, 8, 9)
)


class LakeHarness:
    """Test harness that appends source data and runs CLI commands on the lake that ingests it."""

    def __init__(self, lake, folder):
        self.lake, self.folder = lake, folder
        (folder / "plan.json").write_text(json.dumps(PLAN | {"check_reports": True}))
        self.add(**dict.fromkeys(SOURCE_SCHEMAS, ()))

    def add(self, **tables):
        for name, rows in tables.items():
            writer = (
                literal_frame(self.lake.spark, rows, SOURCE_SCHEMAS[name])
                .coalesce(1)
                .write
            )
            writer.parquet(f"{self.folder}/{name}.parquet", mode="append")

    def run(self, command, *args):
        options = ["--lake", self.lake.root.uri, "--name", self.lake.name]
        options += ["--plan", f"{self.folder}/plan.json"] * (
            command not in ("runs", "capture")
        )
        options += ["--data", str(self.folder)] * (command in ("refresh", "reconcile"))
        main([command, *args, *options])

    def load(self, **tables):
        self.add(**tables)
        self.run("refresh")

    def ask(self, *args):
        output_path = f"{self.folder}/answer-{len(list(self.folder.iterdir()))}"
        self.run(*args, "--output", output_path)
        return self.lake.spark.read.parquet(output_path)

    def gold(self, name, *columns):
        return as_multiset(
            self.lake.spark.table(f"{self.lake.name}_gold.{name}").select(*columns)
        )


@pytest.fixture
def service(lake, tmp_path):
    harness = LakeHarness(lake, tmp_path)
    harness.load(
        users=[(1, "basic", "x", MONDAY), (2, "basic", "x", MONDAY)],
        plays=[
            (1, 1, 100, MONDAY),
            (2, 1, 50, MONDAY),
            (3, 2, 70, TUESDAY),
            (4, 1, 5, None),
        ],
    )
    return harness


def test_updates_deletes_and_history_queries(service, monkeypatch):
    service.add(users=[(1, "plus", "x", TUESDAY)])
    service.load(plays=[(1, 1, 60, MONDAY)], voided=[(3, TUESDAY)])
    assert service.gold("factstream", "*") == as_multiset(
        [(1, 1, 60, MONDAY), (2, 1, 50, MONDAY)]
    )
    assert service.gold("user_weekly_kpis", "*") == as_multiset(
        [(2025, 41, "Plus", 1, 2, 110)]
    )
    assert (4, "source") in as_multiset(service.ask("reconcile", "plays"))

    closed_version = (1, "Basic", MONDAY, MONDAY, TUESDAY)
    assert as_multiset(service.ask("history", "users", "--closed")) == as_multiset(
        [closed_version]
    )
    assert service.ask("history", "users", "--keys", "1").count() == 2
    assert closed_version[:3] in as_multiset(
        service.ask("history", "users", "--at", str(MONDAY))
    )
    diff_df = service.ask("history", "users", "--between", str(MONDAY), str(THURSDAY))
    assert as_multiset(diff_df) == as_multiset(
        [(1, MONDAY, TUESDAY, None, 1, "subscription_type")]
    )

    files_before = list_data_files(service.lake.root)
    for reader_name in ("staged", "current"):
        monkeypatch.delattr(StagedFlow, reader_name)
    service.run("refresh")
    assert list_data_files(service.lake.root) == files_before


def test_refresh_after_compaction_does_not_drop_or_duplicate_rows(service):
    service.load(plays=[(1, 1, 60, MONDAY)], voided=[(3, TUESDAY)])
    service.run("compact", "plays")
    assert (
        count_parquet_rows(
            list_data_files(service.lake.root / "gold/factstream_merged/v2")
        )
        == 3
    )
    service.load(
        plays=[(2, 1, 55, WEDNESDAY), (3, 2, 75, TUESDAY), (5, 2, 9, WEDNESDAY)]
    )
    durations = service.gold("factstream", "stream_id", "listen_duration")
    assert durations == as_multiset([(1, 60), (2, 55), (5, 9)])
    staging_dir = service.lake.root / "gold/factstream_staging/v2"
    assert count_parquet_rows(list_data_files(staging_dir)) == 3 + 2 + 3


def test_erased_user_is_purged_from_data_files_and_not_reingested(
    service, spark, tmp_path
):
    service.load(plays=[(1, 2, 60, WEDNESDAY)])
    literal_frame(spark, [(2,), (None,)], "user_id BIGINT").write.parquet(
        f"{tmp_path}/ids"
    )
    service.run("erase", f"{tmp_path}/ids")
    expected_after_erasure = as_multiset([(1, 1, 100, MONDAY), (2, 1, 50, MONDAY)])
    assert service.gold("factstream", "*") == expected_after_erasure
    assert service.gold(
        "user_weekly_kpis", "weekly_active_users", "total_streams"
    ) == as_multiset([(1, 2)])

    service.add(users=[(2, "plus", "x", THURSDAY)], plays=[(6, 2, 1, THURSDAY)])
    service.run(
        "refresh",
        "--backfill",
        "users",
        "2025-01-01",
        "--backfill",
        "plays",
        "2025-01-01",
    )
    assert service.gold("factstream", "*") == expected_after_erasure
    assert (service.lake.root / "bronze/plays_cdc/cdc.json").read_json() == {
        "cdc": str(THURSDAY)
    }
    suppression_list_files = list_data_files(service.lake.root / "ops")
    assert all(
        pq.read_schema(file).names == ["user_id"] for file in suppression_list_files
    )
    for file in list_data_files(service.lake.root) - suppression_list_files:
        assert 2 not in pq.ParquetFile(file).read().to_pydict().get("user_id", ()), file


def test_failed_refresh_is_logged_and_next_run_recovers(service, tmp_path):
    original_plan = (tmp_path / "plan.json").read_text()
    (tmp_path / "plan.json").write_text(
        original_plan.replace("initcap", "no_such_function")
    )
    with pytest.raises(ExceptionGroup, match="run-2: failed; users in silver"):
        service.load(users=[(3, "plus", "x", TUESDAY)], plays=[(5, 3, 1, WEDNESDAY)])
    (tmp_path / "plan.json").write_text(original_plan)
    service.run("refresh")

    run_log_df = service.ask("runs")
    failed_run_df = run_log_df.filter("run_no = 2").select(
        "table_name", "layer", "status", "rows_total"
    )
    assert as_multiset(failed_run_df) == as_multiset(
        [
            ("users", "bronze", "succeeded", 3),
            ("users", "silver", "failed", 2),
            ("users", "gold", "skipped", 2),
            *[
                ("plays", layer, "succeeded", 4)
                for layer in ("bronze", "silver", "gold")
            ],
            ("user_weekly_kpis", "report", "skipped", None),
        ]
    )
    (failure,) = run_log_df.dropna(subset="error").collect()
    assert "no_such_function" in failure.error
    assert service.gold("dimuser", "user_id") == as_multiset([(1,), (2,), (3,)])
    alerts_df = service.ask("runs", "--alerts").select("run_id", "status")
    assert as_multiset(alerts_df) == as_multiset(
        [("run-1", "succeeded"), ("run-2", "failed"), ("run-3", "succeeded")]
    )


def test_cli_captures_snapshot_changes(lake, tmp_path):
    harness = LakeHarness(lake, tmp_path)
    harness.add(voided=[(3, MONDAY)])
    snapshot_path = f"{tmp_path}/voided.parquet"
    command = ["capture", "voided", "--snapshot", snapshot_path, "--keys", "stream_id"]
    assert as_multiset(harness.ask(*command)) == as_multiset([(1, 3, "insert", MONDAY)])
    assert harness.ask(*command).count() == 0
