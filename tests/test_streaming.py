from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tempolake.ingest.bronze import Bronze
from tempolake.lake import BatchLog, Lake
from tempolake.model import PLAYS, STAR, USERS
from tempolake.silver.replay import replay_into_silver
from tempolake.silver.stream import SilverSpec, SilverStream
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame
from tempolake.streaming import queries
from tempolake.streaming.enriched_plays import EnrichedPlays
from tempolake.streaming.hourly_devices import HourlyDevices
from tempolake.streaming.monitor import FreshnessMonitor
from tempolake.streaming.plays_after_update import PlaysAfterUpdate
from tempolake.streaming.sessions import Sessions
from tempolake.streaming.track_totals import TrackTotals
from tempolake.streaming.trending_tracks import TrendingTracks
from tests.helpers import (
    assert_same_table,
    at,
    as_multiset,
    list_data_files,
    delete_last_commit,
    interrupt,
    reopen_lake,
    count_parquet_rows,
    run_sql,
    load_reference_sql,
)
from tests.test_silver import write_external_file

LIVE_TABLES = {
    EnrichedPlays: queries.stream_enrich_plays,
    HourlyDevices: queries.stream_hourly_devices,
    PlaysAfterUpdate: queries.stream_plays_after_update,
    Sessions: queries.stream_sessions,
    TrackTotals: queries.stream_track_totals,
    TrendingTracks: queries.stream_trending_tracks,
}
TRIGGER_INTERVAL = "200 milliseconds"


@pytest.fixture(scope="module")
def after_interruptions(spark, folders):
    """Build each table, failing every load just before commit and then simulating a restart."""

    def build_table(job):
        lake = Lake.scratch(spark)
        for _ in replay_into_silver(Dataset(spark, folders["odd"]), lake, PLAYS, USERS):
            stop_before_commit(job(lake))
            job(reopen_lake(lake)).refresh()
        job(reopen_lake(lake)).refresh()
        return job(reopen_lake(lake)).read().toArrow()

    with ThreadPoolExecutor(len(LIVE_TABLES)) as pool:
        return {job: pool.submit(build_table, job) for job in LIVE_TABLES}


def stop_before_commit(table):
    original_apply = table.apply
    table.apply = lambda batch_df, batch_id: interrupt(
        original_apply(batch_df, batch_id)
    )
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        table.refresh()


@pytest.mark.parametrize("job", LIVE_TABLES)
def test_results_are_exactly_once_after_interruptions(
    after_interruptions, folders, job
):
    expected = run_sql(folders["odd"], load_reference_sql(LIVE_TABLES[job]))
    assert_same_table(after_interruptions[job].result(), expected)


def append_plays(lake, load_no, *timestamps, user_id=1):
    """Append one play per timestamp to the silver table for the given user."""
    rows = [
        (100 * load_no + i, user_id, 1, 1, 10, "Phone", at(timestamp), load_no)
        for i, timestamp in enumerate(timestamps)
    ]
    plays_df = literal_frame(lake.spark, rows, PLAYS.ddl)
    BatchLog(lake, "silver", PLAYS.name).append_batch(load_no, plays_df)


def test_late_play_merges_two_sessions_without_rewriting_others(any_session):
    sessions = Sessions(lake := Lake.scratch(any_session))
    append_plays(lake, 1, "2025-12-31 23:45", "2026-01-01 00:45", "2026-01-05 08:00")
    append_plays(lake, 2, "2026-01-01 00:15", user_id=2)
    sessions.refresh()
    files_before = list_data_files(sessions.table.data)
    append_plays(lake, 3, "2026-01-01 00:15")
    sessions.refresh()
    files_after = list_data_files(sessions.table.data)
    assert (
        files_before < files_after
        and count_parquet_rows(files_after - files_before) == 1 + 2
    )
    assert as_multiset(sessions.read().select("session_start", "plays")) == as_multiset(
        [
            (at("2025-12-31 23:45"), 3),
            (at("2026-01-01 00:15"), 1),
            (at("2026-01-05 08:00"), 1),
        ]
    )


def test_track_totals_write_amplification_is_below_2x_on_last_load(
    spark, lake, folders
):
    dataset = Dataset(spark, folders["medium"])
    for load_no in replay_into_silver(dataset, lake, PLAYS):
        files_before = list_data_files(lake.root / "gold")
        TrackTotals(lake).refresh()
    rows_written = count_parquet_rows(
        list_data_files(lake.root / "gold") - files_before
    )
    assert rows_written < 2 * dataset.delivered_in(PLAYS, load_no).count()


@pytest.mark.parametrize(
    "after_first_load", [HourlyDevices.refresh, stop_before_commit, id]
)
def test_one_day_watermark_closes_hourly_windows_regardless_of_run_timing(
    lake, after_first_load
):
    append_plays(lake, 1, "2026-01-02 10:00")
    after_first_load(HourlyDevices(lake))
    append_plays(lake, 2, "2026-01-01 09:59:59", "2026-01-01 10:00")
    hourly_devices = HourlyDevices(lake)
    hourly_devices.refresh()
    open_windows = [(at("2026-01-01 10:00"), 1), (at("2026-01-02 10:00"), 1)]
    assert as_multiset(
        hourly_devices.read().select("hour_start", "total_streams")
    ) == as_multiset(open_windows)


def test_runtime_config_propagates_to_stream_with_many_shuffle_partitions(spark):
    session, conf_values = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    session.conf.set("made.up.setting", "kept")
    hourly_devices = HourlyDevices(Lake.scratch(session))
    hourly_devices.apply = lambda batch_df, _: conf_values.append(
        batch_df.sparkSession.conf.get("made.up.setting")
    )
    append_plays(hourly_devices.lake, 1, "2026-01-02 10:00")
    hourly_devices.refresh()
    assert conf_values == ["kept"]


def test_monitor_row_counts_match_source(spark, folders):
    log = (
        queries.stream_freshness_monitor(spark, folders["odd"])
        .orderBy("logged_at")
        .collect()
    )
    for table in STAR:
        events = [event for event in log if event.table_name == table.name]
        batches = [event for event in events if event.event == "batch"]
        source_count = Dataset(spark, folders["odd"]).read(table).count()
        assert sum(batch.rows_read for batch in batches) == source_count
        assert all(batch.delay_seconds > 0 for batch in batches)
        assert (events[-1].event, events[-1].backlog_rows) == ("success", 0)
    assert not spark.streams.active


def test_monitor_resumes_and_logs_batches_with_new_columns_and_external_files(
    spark, lake
):
    stream = SilverStream(lake, SilverSpec("feed"))
    stream.bronze.publish(spark.range(1))
    stream.refresh()
    with FreshnessMonitor(lake, [stream.spec], TRIGGER_INTERVAL) as monitor:
        monitor.watch(until_caught_up=True)
        stream.bronze.publish(spark.range(1, 2).withColumn("added", lit("new")))
        monitor.watch(until_caught_up=True)
        write_external_file(stream, "partner/plain.parquet", id=[2, 3])
        monitor.watch(until_caught_up=True)
    assert as_multiset(stream.read()) == as_multiset(
        [(0, None), (1, "new"), (2, None), (3, None)]
    )
    assert as_multiset(
        monitor.log().filter("event = 'batch'").select("rows_read")
    ) == as_multiset([(1,), (2,)])


def test_resumed_monitor_excludes_rows_read_by_previous_run(spark, lake):
    stream = SilverStream(lake, SilverSpec("feed", unique_by=("id",)))
    stream.bronze.publish(spark.range(5))
    stream.refresh()
    delete_last_commit(stream.checkpoint)
    stream.bronze.publish(spark.range(4, 6))
    with FreshnessMonitor(lake, [stream.spec], TRIGGER_INTERVAL) as monitor:
        monitor.watch(until_caught_up=True)
    batches_df = monitor.log().filter("event = 'batch'").select("batch_id", "rows_read")
    assert (as_multiset(batches_df), stream.read().count()) == (
        as_multiset([(0, 0), (1, 2)]),
        6,
    )


def test_monitor_alerts_once_on_stall(spark, lake):
    alerts, bronze = [], Bronze(lake, "feed")
    bronze.publish(spark.range(1))
    with FreshnessMonitor(
        lake, [SilverSpec("feed")], "999 days", timedelta(0), alerts.append
    ) as monitor:
        monitor.watch(until_caught_up=True)
        alerts.clear()
        bronze.publish(spark.range(3))
        monitor.poll()
        monitor.poll()
    assert [(alert.event, alert.backlog_rows) for alert in alerts] == [("stall", 3)]


def test_monitor_alerts_on_failure(spark, lake):
    alerts = []
    spec = SilverSpec("feed", clean=lambda df: df.withColumn("ratio", 1 / col("id")))
    Bronze(lake, "feed").publish(spark.range(1))
    with FreshnessMonitor(
        lake, [spec], TRIGGER_INTERVAL, alert=alerts.append
    ) as monitor:
        with pytest.raises(RuntimeError, match="feed"):
            monitor.watch()
    assert [alert.event for alert in alerts] == ["failure"]
    assert "DIVIDE_BY_ZERO" in alerts[0].detail
