"""Tests for jobs whose tasks fail midway and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tempolake.gold.staging import Staging
from tempolake.operators.joins import lookup
from tempolake.silver.stream import SilverSpec, SilverStream
from tests.helpers import as_multiset, list_data_files

NUM_ROWS = 4000
EXPECTED_IDS = as_multiset((row_id,) for row_id in range(NUM_ROWS))


@pytest.fixture
def dying():
    """Return an identity transformation that fails the first attempt of each task."""

    @udf("long")
    def fail_first_attempt(row_id):
        if row_id % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return row_id

    return lambda df: df.withColumn("id", fail_first_attempt("id"))


@pytest.fixture
def ids(at_scale):
    return at_scale.range(NUM_ROWS, numPartitions=4)


def test_silver_and_staging_write_rows_exactly_once_on_task_retry(lake, ids, dying):
    silver = SilverStream(lake, SilverSpec("events", clean=dying))
    silver.bronze.publish(ids)
    assert (silver.refresh(), as_multiset(silver.read())) == (NUM_ROWS, EXPECTED_IDS)

    staging = Staging(lake, "events", {"even": "id % 2 = 0"})
    assert staging.append(dying(silver.read()), 0).count() == NUM_ROWS // 2
    staging.record_counts(dying(silver.read()), 0)
    assert as_multiset(staging.metrics().select("passed", "failed")) == as_multiset(
        [(NUM_ROWS // 2, NUM_ROWS // 2)]
    )


def test_orphan_silver_file_from_failed_task_is_ignored(lake, ids):
    silver = SilverStream(lake, SilverSpec("events"))
    staging = Staging(lake, "events", {})
    silver.bronze.publish(ids)
    silver.refresh()
    data_file = min(list_data_files(silver.table.data))
    attempt_dir = data_file.parent / "_temporary" / "0" / "_temporary" / "attempt_0"
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "part-left-behind.parquet").write_bytes(data_file.read_bytes())
    staging.refresh(silver.table)
    assert (
        as_multiset(silver.read()) == as_multiset(staging.table.read()) == EXPECTED_IDS
    )


def test_skewed_join_returns_rows_exactly_once_on_task_retry(ids, dying):
    fact_df = dying(ids).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    assert (
        as_multiset(dying(lookup(fact_df, ids.toDF("key"), "key", "left")).drop("key"))
        == EXPECTED_IDS
    )
