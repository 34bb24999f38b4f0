"""End-to-end pipeline tests run through the CLI."""

import json
from pathlib import Path
from uuid import uuid4

import pytest

from tempolake.cli import main
from tempolake.plans.config import plan_from_json
from tempolake.sources.literal import literal_frame
from tests.helpers import at, as_multiset, list_data_files, interrupt, fetch_records

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
PLAN_PATH = EXAMPLES_DIR / "database_plan.json"
TABLE_SCHEMAS = {
    "listeners": "user_id INT, country STRING, subscription_type STRING, updated_at TIMESTAMP_NTZ",
    "tracks": "track_id INT, track_name STRING, duration_sec INT, updated_at TIMESTAMP_NTZ",
    "plays": "stream_id BIGINT, user_id INT, track_id INT, listen_duration INT, "
    "device_type STRING, stream_timestamp TIMESTAMP_NTZ",
}
MONDAY, TUESDAY, WEDNESDAY = (at(f"2025-10-0{day} 12:00") for day in (6, 7, 8))


def test_two_jdbc_loads_followed_by_noop_refresh(spark, lake, tmp_path):
    # The embedded in-memory database exists only in this process.
    url = f"jdbc:derby:memory:d{uuid4().hex};create=true"
    lake_args = ["--lake", lake.root.uri, "--name", lake.name]
    source_args = ["--plan", str(PLAN_PATH), "--jdbc-url", url]

    def insert_and_refresh(**tables):
        for name, rows in tables.items():
            literal_frame(spark, rows, TABLE_SCHEMAS[name]).write.jdbc(
                url, f'"music"."{name}"', "append"
            )
        main(["refresh", *lake_args, *source_args])

    def read_gold(name, *columns):
        return as_multiset(spark.table(f"{lake.name}_gold.{name}").select(*columns))

    insert_and_refresh(
        listeners=[(1, "Aland", "Basic", MONDAY), (None, "Aland", "Plus", MONDAY)],
        tracks=[(5, "a-b", 137, MONDAY), (46, "c", 254, TUESDAY)],
        plays=[(1, 1, 5, 100, "Phone", MONDAY), (2, 1, 46, 50, "Phone", TUESDAY)],
    )
    insert_and_refresh(
        listeners=[(1, "Aland", "Plus", WEDNESDAY)],
        tracks=[(5, "at the mark", 138, TUESDAY), (46, "c", 303, WEDNESDAY)],
        plays=[(2, 1, 46, 60, "Phone", WEDNESDAY), (3, 1, 5, 999, "Phone", MONDAY)],
    )
    upserted_files = list_data_files(lake.root / "gold" / "factstream_merged")
    insert_and_refresh()

    assert (
        list_data_files(lake.root / "gold" / "factstream_merged")
        == upserted_files
        != set()
    )
    assert read_gold("dimuser", "subscription_type", "__END_AT") == as_multiset(
        [("Basic", None)]
    )
    assert read_gold(
        "dimtrack", "track_name", "durationFlag", "__END_AT"
    ) == as_multiset(
        [("a b", "low", None), ("c", "medium", WEDNESDAY), ("c", "high", None)]
    )
    assert read_gold("factstream", "stream_id", "listen_duration") == as_multiset(
        [(1, 100), (2, 60)]
    )
    report_path = str(tmp_path / "served")
    main(["serve", "user_weekly_kpis", *lake_args, "--output", report_path])
    assert as_multiset(spark.read.parquet(report_path)) == as_multiset(
        [(2025, 41, "Basic", 1, 3, 210)]
    )

    unmatched_path = str(tmp_path / "stranded")
    main(["reconcile", "plays", *lake_args, *source_args, "--output", unmatched_path])
    assert as_multiset(spark.read.parquet(unmatched_path)) == as_multiset(
        [(3, "source")]
    )

    count_once_plan = tmp_path / "count_once.json"
    count_once_plan.write_text(
        json.dumps(json.loads(PLAN_PATH.read_text()) | {"count_once": True})
    )
    main(["gold", *lake_args, "--plan", str(count_once_plan)])
    assert read_gold(
        "user_weekly_kpis", "total_streams", "total_listen_duration"
    ) == as_multiset([(2, 160)])


def test_per_layer_commands_with_backfill_and_join(spark, lake, folders, tmp_path):
    lake_args = ["--lake", lake.root.uri, "--name", lake.name]
    source_args = ["--data", folders["odd"]]
    main(["ingest", *lake_args, *source_args])
    main(
        [
            "ingest",
            *lake_args,
            *source_args,
            "--table",
            "fact_stream",
            "--from-date",
            "2026-01-01",
        ]
    )
    main(["silver", *lake_args])
    main(["gold", *lake_args])
    main(["live", "track_totals", *lake_args])
    main(
        [
            "join",
            str(EXAMPLES_DIR / "plays_with_names.json"),
            *lake_args,
            "--output",
            f"{tmp_path}/wide",
        ]
    )

    plays = fetch_records(
        folders["odd"], "FROM fact_stream WHERE stream_timestamp IS NOT NULL"
    )
    backfilled = [play for play in plays if play["stream_timestamp"] > at("2026-01-01")]
    joined_df = spark.read.parquet(f"{tmp_path}/wide")
    assert as_multiset(joined_df.select("stream_id")) == as_multiset(
        [p["stream_id"]] for p in plays + backfilled
    )
    assert joined_df.dropna(subset=["user_name", "track_name"]).count() > 0
    totals_df = spark.table(f"{lake.name}_gold.track_totals").select(
        "track_id", "total_streams"
    )
    upserted_df = spark.table(f"{lake.name}_gold.factstream")
    assert as_multiset(totals_df) == as_multiset(
        upserted_df.groupBy("track_id").count()
    )


def test_readme_example_runs(spark, folders, tmp_path):
    readme = (EXAMPLES_DIR.parent / "README.md").read_text("utf-8")
    namespace = {
        "spark": spark,
        "lake_folder": str(tmp_path),
        "data_folder": folders["odd"],
    }
    exec(readme.split("```python")[1].split("```")[0], namespace)
    valid_users_sql = (
        "FROM dim_user WHERE user_id IS NOT NULL AND updated_at IS NOT NULL"
    )
    expected_ids = {
        (row["user_id"],) for row in fetch_records(folders["odd"], valid_users_sql)
    }
    assert as_multiset(namespace["current_users"].select("user_id")) == as_multiset(
        expected_ids
    )


def test_lists_and_runs_queries(spark, folders, capsys):
    main(["list"])
    assert "key_history: Look up" in capsys.readouterr().out
    main(["query", "key_history", "--data", folders["small"]])
    assert "__END_AT" in capsys.readouterr().out


def test_max_readers_is_set_by_plan_or_cli(spark, lake, monkeypatch):
    readers_by_table = {}

    def record_max_readers(spark, connection, schema, table, split_column):
        interrupt(readers_by_table.update({table: connection.max_readers}))

    monkeypatch.setattr("tempolake.cli.JdbcSource", record_max_readers)
    source_args = [
        "--plan",
        str(PLAN_PATH),
        "--jdbc-url",
        "jdbc:made-up",
        "--readers",
        "20",
    ]
    with pytest.raises(ExceptionGroup):
        main(["ingest", "--lake", lake.root.uri, *source_args])
    assert readers_by_table == {"listeners": 20, "tracks": 20, "plays": 32}


def test_plan_rejects_unknown_field():
    entry = (
        '{"table": "t", "change_column": "c", "keys": ["k"], "form_date": "2025-01-01"}'
    )
    with pytest.raises(TypeError, match="form_date"):
        plan_from_json(f'{{"tables": [{entry}]}}')


def test_plan_rejects_report_with_missing_input_tables():
    with pytest.raises(ValueError, match="factstream"):
        plan_from_json('{"tables": [], "reports": ["avg_listen_duration_per_device"]}')
