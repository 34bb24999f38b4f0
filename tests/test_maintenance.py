import pytest

from tempolake.gold.staging import Staging
from tempolake.lake import BatchLog, Location, Table
from tempolake.maintenance import compaction
from tempolake.maintenance.erasure import ErasureReport, erase_keys
from tempolake.maintenance.queries import PERSONAL_DATA, user_erasure
from tempolake.model import DATES, PLAYS, TRACKS, USERS
from tempolake.quality.quarantine import Quarantine, with_rule_violations
from tempolake.sources.dataset import Dataset
from tempolake.sources.literal import literal_frame
from tests.helpers import (
    Interrupted,
    as_multiset,
    list_data_files,
    largest_task_share,
    fetch_records,
    count_parquet_rows,
)

# Erasing user 1 deletes no rows from partition 1, some from 2, and all from 3 and null.
RETAINED_ROWS = [(2, 1), (None, 1), (2, 2), (None, 2)]
ERASED_ROWS = [(1, 2), (1, 2), (1, 3), (1, None)]


@pytest.fixture
def events(spark, lake):
    table = Table(lake, "source", "events")
    df = literal_frame(spark, RETAINED_ROWS + ERASED_ROWS, "user_id INT, part INT")
    table.declare(df.schema, ["part"])
    table.append(df.coalesce(1))
    return table


@pytest.fixture
def notices(spark):
    return literal_frame(spark, [(1,), (1,), (99,), (None,)], "user_id INT")


@pytest.fixture
def fragmented(spark, lake, folders):
    table = Table(lake, "silver", "plays")
    table.declare(PLAYS.schema)
    table.append(Dataset(spark, folders["odd"]).read(PLAYS).repartition(8))
    return table


def test_erasure_purges_rows_and_rewrites_only_affected_files(lake, events, notices):
    files_before, (unaffected_file,) = list_data_files(lake.root), list_data_files(
        events.data / "part=1"
    )
    mtime_before = unaffected_file.stat().st_mtime_ns
    report = erase_keys(events, "user_id", notices)
    assert report == ErasureReport(rows_before=8, rows_after=4, keys_erased=1)
    assert erase_keys(events, "user_id", notices).rows_erased == 0
    assert as_multiset(events.read()) == as_multiset(RETAINED_ROWS)
    assert (
        list_data_files(lake.root) == files_before
        and unaffected_file.stat().st_mtime_ns == mtime_before
    )
    assert count_parquet_rows(files_before) == len(RETAINED_ROWS)


def test_interrupted_erasure_preserves_unrelated_rows(events, notices, monkeypatch):
    original_take_content_of = Location.take_content_of

    def fail_on_one_partition(file, content):
        if "part=3" in file.uri:
            raise Interrupted
        original_take_content_of(file, content)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(Location, "take_content_of", fail_on_one_partition)
        erase_keys(events, "user_id", notices)
    assert as_multiset(events.read()) == as_multiset([*RETAINED_ROWS, (1, 3)])
    erase_keys(events, "user_id", notices)
    assert as_multiset(events.read()) == as_multiset(RETAINED_ROWS)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_user_erasure_report(spark, folders, tables):
    ids_to_erase = {
        row["user_id"] for row in fetch_records(folders[tables], "FROM user_delete")
    }
    expected = []
    for feed in PERSONAL_DATA:
        user_ids = [
            row["user_id"]
            for row in fetch_records(folders[tables], f"FROM {feed.name}")
        ]
        matches = [user_id for user_id in user_ids if user_id in ids_to_erase]
        expected.append(
            (
                feed.name,
                len(user_ids),
                len(matches),
                len(user_ids) - len(matches),
                len(set(matches)),
            )
        )
    assert as_multiset(user_erasure(spark, folders[tables])) == as_multiset(expected)


def test_repeated_compaction_preserves_rows(fragmented):
    rows_before = as_multiset(fragmented.read())
    for _ in range(2):
        report = compaction.compact_plays(fragmented).collect()
        assert as_multiset(fragmented.read().drop("play_date")) == rows_before
        assert {partition.file_count for partition in report} == {1}
        assert len(list_data_files(fragmented.data)) == len(report)
    assert len(fragmented.superseded()) == 2


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    files_before = list_data_files(fragmented.home)
    monkeypatch.setattr(compaction, "group_into_files", lambda df, *_: df.limit(3))
    with pytest.raises(RuntimeError, match="new files have 3"):
        compaction.compact_plays(fragmented)
    assert list_data_files(fragmented.home) == files_before


def test_skewed_date_is_split_across_tasks_even_with_duplicate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(0, 9000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS day"
    )
    assert largest_task_share(compaction.group_into_files(skewed_df, "day", 200)) < 0.25


def test_streaming_source_log_allows_erasure_but_rejects_compaction(
    spark, lake, notices
):
    log = BatchLog(lake, "silver", "log")
    staging = Staging(lake, "log", {})
    log.append_batch(0, literal_frame(spark, [(1,), (2,)], "user_id INT").coalesce(1))
    staging.refresh(log)
    log.append_batch(1, literal_frame(spark, [(1,), (3,)], "user_id INT").coalesce(1))
    erase_keys(log, "user_id", notices)
    staging.refresh(log)
    assert as_multiset(staging.table.read()) == as_multiset([(1,), (2,), (3,)])
    with pytest.raises(ValueError, match="stream"):
        compaction.compact_plays(log)


def test_clean_and_quarantined_rows_add_up_to_input(spark, lake, folders):
    plays_df, *dim_dfs = map(
        Dataset(spark, folders["odd"]).read, (PLAYS, USERS, TRACKS, DATES)
    )
    quarantine = Quarantine(lake, "plays")
    for _ in range(2):
        quarantine.append(0, with_rule_violations(plays_df, *dim_dfs))
    clean = as_multiset(quarantine.clean.read())
    quarantined = as_multiset(quarantine.faulty.read().drop("faults"))
    assert clean and quarantined and clean + quarantined == as_multiset(plays_df)
