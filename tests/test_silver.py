import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tempolake.lake import BatchLog, Lake
from tempolake.silver import queries
from tempolake.silver.repair import repair_silver
from tempolake.silver.stored_schema import evolve_schema
from tempolake.silver.stream import SilverSpec, SilverStream, refresh_silver
from tempolake.sources.literal import literal_frame
from tempolake.streaming.dedup import append_deduplicated
from tests.helpers import (
    at,
    as_multiset,
    list_data_files,
    delete_last_commit,
    local_path,
    fetch_records,
    reopen_lake,
)


def publish_to_bronze(stream, rows, schema="id INT, name STRING"):
    stream.bronze.publish(literal_frame(stream.table.spark, rows, schema))


def write_external_file(stream, relative_path, modified_at=None, **columns):
    """Write a Parquet file to the stream's bronze directory to simulate an external writer."""
    file_path = local_path(stream.bronze.folder) / relative_path
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), file_path)
    if modified_at:
        os.utime(file_path, (modified_at, modified_at))


def test_deduplicates_across_restarts(lake):
    spec = SilverSpec("people", unique_by=("id",))
    stream = SilverStream(lake, spec)
    publish_to_bronze(stream, [(1, "first"), (1, "first"), (None, "first")])
    publish_to_bronze(stream, [(1, "second"), (2, "first")])
    assert stream.refresh() == 3

    restarted = SilverStream(reopen_lake(lake), spec)
    publish_to_bronze(restarted, [(2, "second"), (None, "second"), (3, "first")])
    assert [restarted.refresh(), restarted.refresh()] == [1, 0]
    assert dict(restarted.read().collect()) == dict.fromkeys([1, 2, 3, None], "first")


@pytest.mark.parametrize("broadcast_limit", ["10m", "200", "-1"])
def test_deduplicates_regardless_of_broadcast_threshold(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    target = BatchLog(Lake.scratch(session), "silver", "kept")
    for batch_id, ids in enumerate([[1, 3, 5, 7, None], [3, 4, 4, 5, None], [None]]):
        batch_df = literal_frame(
            session, [(key, batch_id) for key in ids], "id INT, batch INT"
        )
        append_deduplicated(batch_df, batch_id, target, ["id"], ["batch"])
    assert as_multiset(target.read()) == as_multiset(
        [(1, 0), (3, 0), (4, 1), (5, 0), (7, 0), (None, 0)]
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"unique_by": ("id",)}, {"declared": "id INT, name STRING", "rescue": True}],
)
def test_replaying_uncommitted_batch_is_idempotent(lake, options):
    stream = SilverStream(lake, SilverSpec("people", **options))
    for key in (1, 2):
        publish_to_bronze(stream, [(key, "a")])
        stream.refresh()
    delete_last_commit(stream.checkpoint)
    publish_to_bronze(stream, [(3, "a")])
    stream.refresh()
    assert as_multiset(stream.read().select("id")) == as_multiset([(1,), (2,), (3,)])


def test_schema_evolution_adds_and_retains_new_columns(lake):
    stream, other_stream = (
        SilverStream(lake, SilverSpec(name)) for name in ("people", "other")
    )
    publish_to_bronze(other_stream, [(9, "z")])
    batches = [
        ([(1, "a", "{}")], "id INT, name STRING, _rescued_data STRING"),
        ([(2, {"os": None}), (3, None)], "id BIGINT, client STRUCT<os: STRING>"),
        ([(4, "d")], "id INT, name STRING"),
    ]
    for rows, schema in batches:
        publish_to_bronze(stream, rows, schema)
        refresh_silver(lake, [stream.spec, other_stream.spec])
    expected = [(1, "a", None), (2, None, (None,)), (3, None, None), (4, "d", None)]
    assert as_multiset(lake.spark.table(stream.table.name)) == as_multiset(expected)
    assert other_stream.read().columns == ["id", "name"]


def test_schema_evolves_while_stream_is_running(lake):
    stream = SilverStream(lake, SilverSpec("people"))
    publish_to_bronze(stream, [(1, "a")])
    query = stream.start(every="100 milliseconds")
    query.processAllAvailable()
    publish_to_bronze(stream, [(2, "b", 7)], "id INT, name STRING, age INT")
    query.processAllAvailable()
    query.stop()
    assert as_multiset(stream.read()) == as_multiset([(1, "a", None), (2, "b", 7)])


@pytest.mark.parametrize(
    "options",
    [{}, {"unique_by": ("id",)}, {"declared": "id INT, name STRING", "rescue": True}],
)
def test_external_files_are_ingested_exactly_once(lake, options):
    stream = SilverStream(lake, SilverSpec("people", trace_files=True, **options))
    publish_to_bronze(stream, [(1, "own")])
    write_external_file(stream, "plain.parquet", id=[2, 3], name=["b", "c"])
    write_external_file(
        stream, "day=1/a b/100% [odd]+{name}*", name=["d"], id=[4], age=[7]
    )
    write_external_file(stream, "no rows.parquet", id=pa.array([], pa.int32()))
    assert stream.refresh() == 4
    delete_last_commit(stream.checkpoint)
    write_external_file(stream, "day=1/ancient.pq", modified_at=86_400, id=[5])
    publish_to_bronze(stream, [(6, "own")])
    stream.refresh()
    assert stream.refresh() == 0

    silver_df = stream.read().select("id", "name", "source_folder", "source_file")
    assert as_multiset(silver_df.filter("name = 'own'").select("id")) == as_multiset(
        [(1,), (6,)]
    )
    assert as_multiset(silver_df.filter("name IS DISTINCT FROM 'own'")) == as_multiset(
        [
            (2, "b", "", "plain.parquet"),
            (3, "c", "", "plain.parquet"),
            (4, "d", "day=1/a b", "100% [odd]+{name}*"),
            (5, None, "day=1", "ancient.pq"),
        ]
    )
    extra_column = "_rescued_data" if "rescue" in options else "age"
    assert as_multiset(stream.read().select(extra_column).dropna()) in (
        as_multiset([(7,)]),
        as_multiset([('{"age":7}',)]),
    )


def test_deduplication_keeps_row_from_oldest_pending_file(lake):
    stream = SilverStream(lake, SilverSpec("people", unique_by=("id",)))
    publish_to_bronze(stream, [(1, "newest"), (2, "only")])
    write_external_file(stream, "a.parquet", modified_at=2000, id=[1], name=["newer"])
    write_external_file(stream, "z.parquet", modified_at=1000, id=[1], name=["oldest"])
    stream.refresh()
    assert as_multiset(stream.read()) == as_multiset([(1, "oldest"), (2, "only")])


def test_rescues_values_on_type_drift(lake):
    stream = SilverStream(
        lake, SilverSpec("feed", declared="id INT, name STRING", rescue=True)
    )
    publish_to_bronze(stream, [(1, "a")])
    publish_to_bronze(
        stream, [("2", None), ("two", 1.5)], "id STRING, `odd.name` DOUBLE"
    )
    stream.refresh()
    assert as_multiset(stream.read()) == as_multiset(
        [
            (1, "a", None, None),
            (2, None, None, None),
            (None, None, "id,odd.name", '{"id":"two","odd.name":1.5}'),
        ]
    )


def test_landing_feed_is_recoverable_from_rescued_data(spark, folders):
    converters = {"date_key": int, "listen_duration": int, "stream_timestamp": at}
    source_rows = fetch_records(folders["odd"], "FROM stream_landing")
    source_by_key = {(row["stream_id"], row["load_no"]): row for row in source_rows}
    rows = queries.rescue_columns(spark, folders["odd"]).toArrow().to_pylist()
    assert len(rows) == len(source_rows)
    for row in rows:
        rescued = json.loads(row["_rescued_data"] or "{}")
        assert row["rescued_columns"] == (",".join(sorted(rescued)) or None)
        for column, value in source_by_key[row["stream_id"], row["load_no"]].items():
            if column in rescued:
                assert value is not None and (rescued[column], row.get(column)) == (
                    value,
                    None,
                )
            elif column in converters and value is not None:
                assert row[column] == converters[column](value.strip(" "))
            else:
                assert row.get(column) == value


def test_upper_user_names(spark, folders):
    users = fetch_records(folders["odd"], "FROM dim_user")
    expected = [
        {**u, "user_name": u["user_name"] and u["user_name"].upper()} for u in users
    ]
    assert as_multiset(queries.upper_user_names(spark, folders["odd"])) == as_multiset(
        u.values() for u in expected
    )


def test_repair_rebuilds_only_tables_with_unexpected_columns(lake):
    people, bands = (
        SilverStream(lake, SilverSpec(name)) for name in ("people", "bands")
    )
    specs = [people.spec, bands.spec]
    publish_to_bronze(people, [(1, "a")])
    publish_to_bronze(bands, [(1, "jazz"), (2, "rock")], "id INT, genre STRING")
    evolve_schema(bands.stored_schema, people.bronze, people.bronze.deliveries())
    refresh_silver(lake, specs)
    lake_files = list_data_files(lake.root)
    people_files = list_data_files(people.table.home)

    people_report = ("people", "", False, "id,name", 1)
    assert as_multiset(repair_silver(lake, specs)) == as_multiset(
        [people_report, ("bands", "name", True, "genre,id", 2)]
    )
    assert as_multiset(repair_silver(lake, specs)) == as_multiset(
        [people_report, ("bands", "", False, "genre,id", 2)]
    )
    assert lake_files <= list_data_files(lake.root)
    assert list_data_files(people.table.home) == people_files
