"""Append-only tables with exactly-once writes per batch ID."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from tempolake.lake.location import Draft, Location
from tempolake.lake.table import Table
from tempolake.sources.literal import empty_frame

_METADATA_FILE = "_notes.json"


class BatchLog(Table):
    """An append-only table with one folder per batch ID.

    Batch writes are atomic and idempotent, which makes the table an exactly-once sink for
    `foreachBatch`.
    """

    _append_only = True

    def append_batch(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        return self.store_batch(batch_id, df).read_rows(df.schema)

    def store_batch(
        self,
        batch_id: int,
        df: DataFrame,
        observation: Observation | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Location:
        """Write a batch unless it already exists, and return its folder.

        `notes` and the metrics from `observation` are saved as batch metadata.
        """
        self.declare(df.schema)
        folder = self._batch_folder(batch_id)
        if not folder.exists():
            with Draft(self.home) as draft:
                draft.write_rows(df, packed=True)
                if metadata := {
                    **(observation.get if observation else {}),
                    **(notes or {}),
                }:
                    (draft / _METADATA_FILE).write_json(metadata)
                draft.publish_as(folder)
        return folder

    def adopt_batch(
        self, batch_id: int, source_folder: Location, schema: StructType
    ) -> None:
        """Publish already written files as a batch, unless that batch exists.

        A missing source folder produces an empty batch.
        """
        self.declare(schema)
        folder = self._batch_folder(batch_id)
        if not folder.exists():
            source_folder.make_folder()
            source_folder.publish_as(folder)

    def batch_ids(self) -> list[int]:
        return sorted(
            int(folder.name.removeprefix("batch_")) for folder in self.data.children()
        )

    def last_batch(self) -> int | None:
        return max(self.batch_ids(), default=None)

    def notes(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata saved with a batch."""
        return (self._batch_folder(batch_id) / _METADATA_FILE).read_json() or {}

    def last_notes(self) -> dict[str, Any]:
        last_batch_id = self.last_batch()
        return {} if last_batch_id is None else self.notes(last_batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.files(self._batch_folder(batch_id))

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches with an ID lower than `batch_id`."""
        data_folder = self.data
        folders = [
            data_folder / _folder_name(id_)
            for id_ in self.batch_ids()
            if id_ < batch_id
        ]
        return self.files(*folders) if folders else empty_frame(self.spark, self.schema)

    def take_compacted(
        self, source_folder: Location, schema: StructType, rows: int
    ) -> None:
        self._restart_from(source_folder, self.last_notes())

    def _restart_from(self, source_folder: Location, notes: Mapping[str, Any]) -> None:
        """Switch to a data folder with `source_folder` as its only batch, under the latest ID."""
        (source_folder / _METADATA_FILE).write_json(dict(notes))
        self.switch_to(source_folder, self.schema, (), _folder_name(self.last_batch()))

    def _batch_folder(self, batch_id: int) -> Location:
        return self.data / _folder_name(batch_id)


def _folder_name(batch_id: int) -> str:
    return f"batch_{batch_id:010d}"
