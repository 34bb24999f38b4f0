"""Run this package's Python code on executors, over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tempolake.lake.location import Location
from tempolake.scratch import scratch_folder

# Intermediate arrays take about ten times the size of the text, so limit the text per slice.
SLICE_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def map_slices(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply `transform` to each Arrow batch slice of `df`, with `ddl` as the output schema."""
    ship_package(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_slices(batches):
            yield pa.RecordBatch.from_pydict(transform(batch_slice), schema)

    return df.mapInArrow(transform_batches, ddl)


def iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's slices, then release unused memory, since workers outlive tasks."""
    for batch in batches:
        yield from _split_batch(batch)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into row slices of about `SLICE_BYTES`, measured by `text` or `text_bytes`."""
    if "text" in batch.schema.names:
        sizes = pc.binary_length(batch["text"])
    elif "text_bytes" in batch.schema.names:
        sizes = batch["text_bytes"]
    else:
        return [batch]
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
    return [
        batch.slice(start, end - start)
        for start, end in pairwise(offsets)
        if end > start
    ]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an `ARRAY<BIGINT>` column from 64-bit values, where row `i` starts at `offsets[i]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors via the shared folder, once per application.

    An executor holds several off-heap copies of each batch while sending it to a worker, so the
    Arrow batch size is also capped at `SLICE_BYTES` unless the session already sets a limit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).resolve().parents[1]
        if package_dir.is_dir():
            archive = (
                Location(spark, scratch_folder(spark)).absolute()
                / "tempolake-source.zip"
            )
            archive.write_bytes(_zip_package(package_dir))
            sc.addPyFile(archive.uri)
        _shipped_app_ids.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    return buffer.getvalue()
