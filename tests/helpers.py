"""Helpers for comparing results and building small test inputs."""

import math
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from importlib import resources
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tempolake.lake import Lake


class Interrupted(Exception):
    """Simulates a process crash at a chosen point."""


def interrupt(*args, **kwargs):
    raise Interrupted


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def as_multiset(rows) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def load_reference_sql(query) -> str | None:
    """Load a query's reference DuckDB SQL from its package, or return None if there is none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(conn.sql(sql))


def fetch_records(data_dir: str, sql: str) -> list[dict]:
    return run_sql(data_dir, sql).to_pylist()


def fetch_latest_plays(data_dir: str) -> list[dict]:
    """Return the latest record per stream_id in timestamp order, ignoring null timestamps."""
    latest_by_id = {}
    for row in fetch_records(
        data_dir, "FROM fact_stream ORDER BY stream_timestamp, load_no"
    ):
        if row["stream_timestamp"] is not None:
            latest_by_id[row["stream_id"]] = row
    return sorted(
        latest_by_id.values(),
        key=lambda row: (row["stream_timestamp"], row["stream_id"]),
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_same_value, left, right)), f"{left} != {right}"


def reopen_lake(lake: Lake) -> Lake:
    """Reopen the lake with no tables in the catalog, simulating a process restart."""
    return Lake(lake.spark, lake.root.uri, f"reopened_{uuid4().hex}")


def list_data_files(location) -> set[Path]:
    """Recursively list the Parquet files under a local lake directory."""
    return set(local_path(location).rglob("*.parquet"))


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def local_path(location) -> Path:
    return Path(location.uri.removeprefix("file:"))


def delete_last_commit(checkpoint) -> None:
    """Delete a test stream's latest commit to simulate a crash between a batch and its commit."""
    commits_dir = local_path(checkpoint) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_exchanged_rows(df: DataFrame, exchange_type: str) -> float:
    """Return the approximate row count of the plan's "Shuffle" or "Broadcast" exchanges."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(
                rf"{exchange_type}QueryStage.*rowCount=([0-9.E+]+)", plan.getvalue()
            ),
        )
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_counts = Counter(
        pid for *_, pid in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    non_float_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value, keep in zip(row, non_float_mask) if keep]
        ),
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
