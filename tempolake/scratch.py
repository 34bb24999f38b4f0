"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet v2 stores ids and timestamps with bit-packed delta encoding, in about half the space.
PARQUET_V2_OPTIONS = {"parquet.writer.version": "v2"}


def scratch_folder(spark: SparkSession) -> str:
    """A fresh path under the folder named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        base_dir = _local_temp_folder()
    return f"{base_dir.rstrip('/')}/tempolake-{uuid4().hex}"


def materialize(rows: DataFrame, packed: bool = False) -> DataFrame:
    """Write rows to Parquet and read them back to truncate lineage and get size statistics."""
    path = scratch_folder(rows.sparkSession)
    rows.write.options(**(PARQUET_V2_OPTIONS if packed else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tempolake-")
