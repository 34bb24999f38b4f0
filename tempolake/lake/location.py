"""Access folders and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property, lru_cache
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tempolake.scratch import PARQUET_V2_OPTIONS


class ParquetFooter(NamedTuple):
    """Parquet footer metadata: the native Parquet schema string and the row count."""

    layout: str
    rows: int


class Location:
    """A path, accessed through Hadoop's file system API with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return self._nearby(f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._nearby(self.uri.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    def absolute(self) -> Location:
        """Return the fully qualified location, with its scheme and absolute path."""
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[Location]:
        """List non-hidden entries sorted by name. The list is empty if the folder is missing."""
        return [self / name for name in sorted(self._entries())]

    def files(self) -> list[Location]:
        """Recursively list the non-empty files at or under this path, skipping hidden entries."""
        return self._files(self._fs.getFileStatus(self._path))

    def modified_at(self) -> datetime:
        milliseconds = self._fs.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(milliseconds / 1000, UTC)

    def footer(self) -> ParquetFooter:
        """Read the footer of this Parquet file."""
        input_file_cls = self._class("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = self._class("org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_cls.open(
            input_file_cls.fromPath(self._path, self._fs.getConf())
        )
        try:
            return ParquetFooter(
                reader.getFileMetaData().getSchema().toString(), reader.getRecordCount()
            )
        finally:
            reader.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_marker(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._fs.createNewFile(self._path)

    def publish_as(self, target: Location) -> None:
        """Publish a completed file or folder with one rename. `target` must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot publish {self.uri} as {target.uri}")

    def read_rows(self, schema: StructType) -> DataFrame:
        """Read the Parquet files at this path with the given schema."""
        return self.spark.read.schema(schema).parquet(self.pattern)

    def write_rows(
        self, df: DataFrame, partition_by: Sequence[str] = (), packed: bool = False
    ) -> None:
        """Write Snappy-compressed Parquet files to this folder, which must not already exist.

        No `_SUCCESS` marker is written, because publishing the folder signals completion.
        """
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer = writer.options(**(PARQUET_V2_OPTIONS if packed else {}))
        writer.parquet(self.uri, partitionBy=list(partition_by), compression="snappy")

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any] | None:
        """Read this JSON file, or return None if it does not exist."""
        return json.loads(self.read_bytes()) if self.exists() else None

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, document: dict[str, Any]) -> None:
        """Write a new JSON file. Use `replace_json` if there may be concurrent readers."""
        self.write_bytes(json.dumps(document).encode())

    def replace_json(self, document: dict[str, Any]) -> None:
        """Atomically create or replace a JSON file, so readers never see a partial write."""
        temp_file = self.parent / f"_{uuid4().hex}.json"
        temp_file.write_json(document)
        self.take_content_of(temp_file)

    def take_content_of(self, source_file: Location) -> None:
        """Move a completed file to this path with one rename, overwriting any existing file."""
        if not self.exists():
            source_file.publish_as(self)
            return
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = self._class("org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(source_file._path, self._path, options)

    def _nearby(self, uri: str) -> Location:
        """Return a location on the same file system, reusing the handle to avoid a lookup."""
        location = Location(self.spark, uri)
        location._fs = self._fs
        return location

    def _entries(self) -> dict[str, Any]:
        statuses = self._fs.listStatus(self._path) if self.exists() else ()
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def _files(self, status) -> list[Location]:
        if not status.isDirectory():
            return [self] if status.getLen() else []
        entries = self._entries()
        return [
            file
            for name in sorted(entries)
            for file in (self / name)._files(entries[name])
        ]

    def _class(self, name: str):
        return _get_java_class(self.spark.sparkContext, name)

    @cached_property
    def _path(self):
        return self._class("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@lru_cache(maxsize=16)
def _get_java_class(sc: SparkContext, name: str):
    return getattr(sc._jvm, name)


class Draft:
    """Context manager that provides a unique temporary staging folder.

    Anything not published is deleted on exit, so failed or empty writes leave no orphaned files.
    """

    def __init__(self, parent: Location):
        self._folder = parent / f"draft-{uuid4().hex}"

    def __enter__(self) -> Location:
        return self._folder

    def __exit__(self, *exc_info: object) -> None:
        self._folder._fs.delete(self._folder._path, True)
