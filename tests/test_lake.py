from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tempolake.lake import BatchLog, Draft, KeyedTable, Lake, Table, keyed_table
from tempolake.lake.schemas import SchemaConflict
from tempolake.operators.narrowing import matching, prefilter_by_keys
from tempolake.parallel import parallel_map
from tempolake.scratch import scratch_folder
from tempolake.sources.literal import literal_frame
from tests.helpers import (
    Interrupted,
    as_multiset,
    list_data_files,
    interrupt,
    local_path,
    reopen_lake,
    count_parquet_rows,
)


class Balances:
    """A keyed table that sums amounts on merge, so a batch applied twice is detectable."""

    def __init__(self, lake):
        self.spark = lake.spark
        self.log = BatchLog(lake, "gold", "movements")
        self.table = KeyedTable(lake, "gold", "balances", ["id"], self.add)

    def apply(self, batch_id, rows):
        batch_df = literal_frame(self.spark, rows, "id BIGINT, amount BIGINT")
        self.table.merge(batch_id, self.log.append_batch(batch_id, batch_df))

    @staticmethod
    def add(rows):
        return (
            rows.groupBy("id")
            .agg(F.sum("amount").alias("amount"))
            .filter("amount != 0")
        )

    def read(self):
        return dict(self.table.read().collect())


@pytest.fixture
def balances(lake):
    table = Balances(lake)
    table.apply(0, [(key, 1) for key in range(40)])
    return table


@pytest.mark.parametrize("session, most_broadcast", [("spark", 1000), ("at_scale", 0)])
def test_merge_writes_only_affected_keys(request, monkeypatch, session, most_broadcast):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_RETIRED", most_broadcast)
    balances = Balances(Lake.scratch(request.getfixturevalue(session)))
    balances.apply(0, [(key, 1) for key in [*range(40), None]])
    balances.apply(1, [(0, 1), (None, 1)])
    files_before = list_data_files(balances.table.data)
    balances.apply(2, [(0, 1), (39, 1), (90, 5), (None, 1)])
    files_after = list_data_files(balances.table.data)
    assert (
        files_before < files_after
        and count_parquet_rows(files_after - files_before) == 4 + 3
    )
    expected = dict.fromkeys(range(39), 1) | {0: 3, 39: 2, 90: 5, None: 3}
    assert as_multiset(balances.table.read()) == as_multiset(expected.items())


def test_table_is_compacted_when_most_rows_are_superseded(balances, monkeypatch):
    monkeypatch.setattr(keyed_table, "MIN_FOLDED_ROWS", 0)
    for batch_id in (1, 2, 3, 3):
        balances.apply(batch_id, [(key, 1) for key in range(40)])
    assert as_multiset(balances.table.read()) == as_multiset(
        (key, 4) for key in range(40)
    )
    assert count_parquet_rows(list_data_files(balances.table.data)) == 3 * 40


def test_merge_deletes_keys_with_no_remaining_rows(balances):
    balances.apply(1, [(key, -1) for key in range(1, 40)] + [(None, 3)])
    assert balances.read() == {0: 1, None: 3}


def test_batch_replay_is_idempotent(balances):
    for batch_id, rows in [
        (1, [(3, 1)]),
        (1, [(3, 1)]),
        (0, [(key, 1) for key in range(40)]),
    ]:
        balances.apply(batch_id, rows)
        assert balances.read() == dict.fromkeys(range(40), 1) | {3: 2}


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(balances, monkeypatch):
    updates = [(key, 1) for key in range(40)]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ):
        patch.setattr(balances.table, "combine", lambda rows: rows.filter("1 / id > 0"))
        balances.apply(1, updates)
    assert balances.read() == dict.fromkeys(range(40), 1)
    balances.apply(1, updates)
    assert balances.read() == dict.fromkeys(range(40), 2)


def test_tables_can_be_reopened_without_original_catalog(balances, lake):
    reopened_lake = reopen_lake(lake)
    Balances(reopened_lake).apply(1, [(3, 1)])
    assert Balances(reopened_lake).read() == dict.fromkeys(range(40), 1) | {3: 2}
    assert lake.spark.table(f"{reopened_lake.name}_gold.MOVEMENTS").count() == 41


def test_session_sees_rows_written_by_another_process(balances, lake):
    Balances(reopen_lake(lake)).apply(1, [(900, 1)])
    balances.apply(2, [(900, 1)])
    assert balances.read()[900] == 2


def test_threads_can_open_same_view_concurrently(balances, lake):
    columns_per_read = parallel_map(
        lake.spark, lambda _: Balances(lake).table.read().columns, range(32)
    )
    assert columns_per_read == [["id", "amount"]] * 32


def test_schema_evolution_allows_widening_but_rejects_type_conflicts(spark, lake):
    log = BatchLog(lake, "silver", "grows")
    log.append_batch(
        0, literal_frame(spark, [(1, {"a": 1})], "n INT, s STRUCT<a: INT>")
    )
    evolved_schema = "N BIGINT, s STRUCT<b: INT>, note STRING"
    log.append_batch(
        1, literal_frame(spark, [(2**40, {"b": 2}, "new")], evolved_schema)
    )
    assert as_multiset(log.read()) == as_multiset(
        [(1, (1, None), None), (2**40, (None, 2), "new")]
    )
    with pytest.raises(SchemaConflict):
        log.append_batch(2, literal_frame(spark, [("text",)], "n STRING"))


def test_replace_overwrites_existing_rows(spark, tmp_path):
    table = Table(
        Lake(spark, str(tmp_path / "it's a lake"), "awkward_path"), "gold", "report"
    )
    table.replace(spark.range(5))
    table.replace(spark.range(2).withColumn("flag", lit(True)))
    assert as_multiset(table.read()) == as_multiset([(0, True), (1, True)])


def test_failed_replace_preserves_existing_rows(spark, lake):
    table = Table(lake, "gold", "report")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(5).selectExpr("1 / id AS ratio"))
    assert (as_multiset(table.read()), table.superseded()) == (
        as_multiset([(0,), (1,)]),
        [],
    )


def test_replace_is_visible_to_reader_with_separate_catalog(spark, lake):
    writer = Table(lake, "gold", "report")
    reader = Table(reopen_lake(lake), "gold", "report")
    for row_count in (1, 2):
        writer.replace(spark.range(row_count))
        assert reader.read().count() == row_count


def test_replace_does_not_overwrite_non_lake_table_with_same_name(spark, lake):
    table = Table(lake, "gold", "taken")
    spark.sql(f"CREATE DATABASE {table.database}")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="isn't part of a lake"):
        table.replace(spark.range(1))
    assert spark.table(table.name).count() == 3


@pytest.mark.parametrize(
    "key", ["id", "'key ' || id", "date_add(DATE '1900-01-01', int(id))"]
)
def test_redelivered_keys_are_matched_without_shuffling_all_stored_rows(at_scale, key):
    stored_df = at_scale.range(100_000).selectExpr("int(nullif(id, 7)) AS id")
    redelivered_df = at_scale.range(0, 100_000, 100).union(at_scale.sql("SELECT NULL"))
    keys_df = redelivered_df.union(at_scale.range(100_000, 130_000))
    stored_df, keys_df = (df.selectExpr(f"{key} AS key") for df in (stored_df, keys_df))
    assert (
        matching(stored_df, keys_df).count()
        == 1001
        <= prefilter_by_keys(stored_df, keys_df).count()
        < 1010
    )


def test_unpublished_draft_is_cleaned_up(spark, lake):
    with pytest.raises(Interrupted), Draft(lake.root) as draft:
        spark.range(3).write.parquet(draft.uri)
        interrupt()
    assert not local_path(draft).exists()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
