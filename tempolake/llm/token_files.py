"""Read and write binary files of Simple-8b encoded token ids, sorted by ascending `doc_id`.

A folder contains one `.s8b` file per `doc_id` range and a Parquet `manifest`. Each file is a
sequence of self-contained segments of a few megabytes. All numbers are little-endian:

    8 bytes   "S8BTOKS1"
    2 uint64  document count, and count of documents with a null id (stored first)
    int64[]   document ids
    int64[]   each document's starting token offset in the segment, plus the final end offset
    ...       token ids, serialized by `simple8b.PackedIds.to_bytes`

The manifest records each segment's `file`, `offset`, `length`, `crc32`, `n_docs`, `n_tokens` and
`start` (its global token offset). Each task attempt writes a uniquely named file, and only the
attempt that Spark commits is added to the manifest. Output from failed tasks is therefore never
visible to readers, and no rename is needed. The folder must be accessible to PyArrow on executors.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tempolake.lake.location import Location
from tempolake.llm.frames import select_id_and_text, add_prefix_sums
from tempolake.llm.simple8b import PackedIds
from tempolake.llm.tokenizing import shared_encoder
from tempolake.llm.workers import ddl_to_arrow_schema, iter_slices, ship_package
from tempolake.scratch import materialize

MANIFEST = "manifest"
SEGMENTS_PER_TASK = 16

_MAGIC = b"S8BTOKS1"
_HEADER = struct.Struct("<8s2Q")
_SEGMENTS_SCHEMA = """part INT, file STRING, offset BIGINT, length BIGINT, crc32 BIGINT,
    n_docs BIGINT, n_tokens BIGINT"""
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, eos_id: int = 0
) -> None:
    """Tokenize each text without truncation, append `eos_id` and write the ids to a new folder.

    A null or empty text produces only `eos_id`. Every row is written, including duplicates. Rows
    with a null id come first, and rows with the same id are sorted by text. Empty input produces
    an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, folder).absolute()
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds token files")
    target.make_folder()
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    uri = target.uri
    schema = ddl_to_arrow_schema(_SEGMENTS_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        slices = iter_slices(batches)
        segments = (
            _encode_segment(batch, tokenizer_json.value, eos_id) for batch in slices
        )
        yield pa.RecordBatch.from_pylist(_write_file(uri, segments), schema)

    partitioned_docs = select_id_and_text(docs).repartitionByRange("doc_id")
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    segments = materialize(sorted_docs.mapInArrow(write_partition, _SEGMENTS_SCHEMA))
    manifest = add_prefix_sums(segments, ["part", "offset"], start=col("n_tokens"))
    staging = target / f"_{MANIFEST}-{uuid4().hex}"
    staging.write_rows(manifest.drop("part"))
    staging.publish_as(target / MANIFEST)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` holds its token ids, including the EOS id,
    as little-endian unsigned 32-bit integers. A corrupt segment fails the job.
    """
    ship_package(spark)
    source = Location(spark, folder).absolute()
    uri = source.uri
    schema = ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(f"{path}/{entry['file']}") as file:
                    segment = file.read_at(entry["length"], entry["offset"])
                if zlib.crc32(segment) != entry["crc32"]:
                    raise OSError(
                        f"{entry['file']} is damaged after byte {entry['offset']}"
                    )
                yield pa.record_batch(
                    _decode_segment(segment, entry["start"]), schema=schema
                )

    manifest = spark.read.parquet((source / MANIFEST).uri)
    n_partitions = max(
        manifest.count() // SEGMENTS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_segments, _DOCUMENTS_SCHEMA
    )


def _encode_segment(
    docs: pa.RecordBatch, tokenizer_json: str, eos_id: int
) -> tuple[bytes, dict]:
    """Tokenize a batch and return the serialized segment and its manifest metadata."""
    token_ids, offsets = shared_encoder(tokenizer_json).encode(docs["text"])
    token_ids = np.insert(token_ids, offsets[1:], eos_id)
    segment = b"".join(
        [
            _HEADER.pack(_MAGIC, len(docs), docs["doc_id"].null_count),
            docs["doc_id"].fill_null(0).to_numpy().astype("<i8"),
            (offsets + np.arange(len(offsets))).astype("<i8"),
            PackedIds.pack(token_ids).to_bytes(),
        ]
    )
    return segment, {
        "crc32": zlib.crc32(segment),
        "n_docs": len(docs),
        "n_tokens": len(token_ids),
    }


def _decode_segment(segment: bytes, start: int) -> list[pa.Array]:
    magic, n_docs, n_null_ids = _HEADER.unpack_from(segment)
    if magic != _MAGIC:
        raise ValueError(f"not a segment of token ids: it starts with {magic!r}")
    index = np.frombuffer(segment, "<i8", 2 * n_docs + 1, _HEADER.size)
    doc_ids, offsets = index[:n_docs], index[n_docs:]
    token_ids = PackedIds.from_bytes(
        memoryview(segment)[_HEADER.size + index.nbytes :]
    ).unpack()
    buffers = [(4 * offsets).astype(np.int32), token_ids.astype("<u4", copy=False)]
    return [
        pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
        pa.array(start + offsets[:-1]),
        pa.array(np.diff(offsets)),
        pa.Array.from_buffers(pa.binary(), n_docs, [None, *map(pa.py_buffer, buffers)]),
    ]


def _write_file(folder: str, segments: Iterator[tuple[bytes, dict]]) -> list[dict]:
    """Write this task's segments, if any, and return their manifest entries."""
    first_segment = next(segments, None)
    if first_segment is None:
        return []
    fs, path = _resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid4().hex}.s8b"
    entries = []
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for segment, metadata in chain([first_segment], segments):
            location = {
                "part": partition_id,
                "file": file_name,
                "offset": file.tell(),
                "length": len(segment),
            }
            entries.append(location | metadata)
            file.write(segment)
    return entries


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)
