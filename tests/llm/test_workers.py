import pyarrow as pa
from pyspark.sql.functions import col, rpad

from tempolake.llm.workers import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    iter_slices,
    ship_package,
)

TEXT_BYTES = 100_000


def test_each_arrow_batch_fits_in_one_slice(spark):
    def count_rows_and_slices(batches):
        for batch in batches:
            counts = {"rows": [len(batch)], "slices": [len(list(iter_slices([batch])))]}
            yield pa.RecordBatch.from_pydict(counts)

    session = spark.newSession()
    ship_package(session)
    text_col = rpad(col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    texts_df = session.range(200, numPartitions=1).select(text_col)
    batch_stats = texts_df.mapInArrow(
        count_rows_and_slices, "rows BIGINT, slices BIGINT"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 200
    assert max(batch.rows for batch in batch_stats) <= SLICE_BYTES // TEXT_BYTES + 1
    assert {batch.slices for batch in batch_stats} == {1}


def test_ship_package_preserves_configured_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32MB")
    ship_package(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32MB"


def test_slices_preserve_row_contents_and_order():
    texts = [None, "", "a" * (3 * SLICE_BYTES), *["b" * (SLICE_BYTES // 2)] * 4, None]
    slices = list(iter_slices([pa.record_batch({"text": texts})]))
    assert [len(batch_slice) for batch_slice in slices] == [3, 2, 2, 1]
    assert [
        text for batch_slice in slices for text in batch_slice["text"].to_pylist()
    ] == texts
