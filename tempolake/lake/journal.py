"""Audit logs for job runs."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from tempolake.lake.table import Lake


class Journal:
    """A run log in `ops/<name>` with one JSON file per entry, numbered from 1 in `number_field`.

    Appending does not launch a Spark job, so failures can be logged even when jobs cannot run.
    """

    def __init__(self, lake: Lake, name: str, number_field: str):
        self.folder = lake.root / "ops" / name
        self.number_field = number_field

    def next_number(self) -> int:
        numbers = (
            int(entry.name.removesuffix(".json")) for entry in self.folder.children()
        )
        return max(numbers, default=0) + 1

    def append(self, entry: Mapping[str, Any]) -> None:
        number = self.next_number()
        (self.folder / f"{number:010d}.json").replace_json(
            {self.number_field: number, **entry}
        )

    def read(self, schema_ddl: str) -> DataFrame:
        """Read all entries into a DataFrame with the given schema."""
        reader = self.folder.spark.read.schema(schema_ddl)
        return reader.json([self.folder.pattern] if self.folder.exists() else [])
