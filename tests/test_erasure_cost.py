import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tempolake.lake import BatchLog, Location
from tempolake.maintenance.erasure import erase_from_files, erase_keys
from tempolake.sources.literal import literal_frame
from tests.helpers import list_data_files, count_exchanged_rows


def test_multi_split_file_is_rewritten_in_order_without_shuffle(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    file = tmp_path / "plays.parquet"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    rows = [{"user_id": n % 7, "n": -n} for n in range(3000)]
    pq.write_table(pa.Table.from_pylist(rows), file, row_group_size=200)
    original_write = DataFrameWriter.parquet
    shuffled_row_counts = []

    def spy_write(writer, *args, **kwargs):
        shuffled_row_counts.append(count_exchanged_rows(writer._df, "Shuffle"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    ids_df = literal_frame(session, [(3,)], "user_id BIGINT")
    location = Location(session, str(tmp_path))
    erase_from_files([location], ids_df.schema, ids_df, location)
    assert pq.read_table(file).to_pylist() == [
        row for row in rows if row["user_id"] != 3
    ]
    assert shuffled_row_counts == [0]


def test_increasing_ids_compress_well_before_and_after_erasure(spark, lake):
    log = BatchLog(lake, "silver", "plays")
    num_rows = 100_000
    log.store_batch(
        0,
        spark.range(0, num_rows, numPartitions=1).selectExpr("id", "id % 7 AS user_id"),
    )
    (file,) = list_data_files(log.data)
    assert file.stat().st_size < num_rows
    erase_keys(log, "user_id", literal_frame(spark, [(3,)], "user_id BIGINT"))
    assert file.stat().st_size < num_rows
