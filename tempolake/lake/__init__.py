"""Storage layer: named Parquet tables under a single root folder."""

from tempolake.lake.batch_log import BatchLog
from tempolake.lake.keyed_table import KeyedTable
from tempolake.lake.location import Draft, Location
from tempolake.lake.table import Lake, Table

__all__ = ["BatchLog", "Draft", "KeyedTable", "Lake", "Location", "Table"]
