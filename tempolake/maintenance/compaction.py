"""Compact a table's small files into fewer, larger files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    xxhash64,
)

from tempolake.gold.change_flow import StagedFlow
from tempolake.lake import Draft, Table
from tempolake.model import LOAD, PLAYS
from tempolake.operators.joins import lookup
from tempolake.parallel import parallel_map
from tempolake.scratch import materialize

# The target file size is this fraction of the table, clamped to these row limits.
TABLE_SHARE_PER_FILE = 1 / 32
MIN_FILE_ROWS, MAX_FILE_ROWS = 50_000, 5_000_000


def compact_by_date(
    table: Table, time_column: str, date_column: str, sort_by: Sequence[str]
) -> None:
    """Compact a table, partitioning it by the date of `time_column`.

    Large partitions are split across several files, and null timestamps go to the null partition.
    The table switches to the new files atomically once their row count is validated, and the old
    files are left in place. Upserted tables also drop their superseded rows. A stream writing to
    the table can resume afterwards, but one reading it cannot, so silver tables are rejected.
    """
    if not table.can_move:
        raise ValueError(
            f"a stream knows the files of {table.name}, and couldn't resume"
        )
    retained_df = table.rows_to_keep().drop(date_column)
    dated_df = retained_df.withColumn(date_column, to_date(time_column))
    row_count = retained_df.count()
    if not row_count:
        return
    rows_per_file = min(
        max(row_count * TABLE_SHARE_PER_FILE, MIN_FILE_ROWS), MAX_FILE_ROWS
    )
    partitioned_df = group_into_files(dated_df, date_column, rows_per_file)
    with Draft(table.home) as draft:
        draft.write_rows(
            partitioned_df.sortWithinPartitions(date_column, *sort_by), [date_column]
        )
        written_count, row_count = (
            draft.read_rows(dated_df.schema).count(),
            table.rows_to_keep().count(),
        )
        if written_count != row_count:
            raise RuntimeError(
                f"{table.name} has {row_count} rows, but its new files have {written_count}"
            )
        table.take_compacted(draft, dated_df.schema, written_count)


def compact_flow(flow: StagedFlow, time_column: str) -> None:
    """Finish any pending batch, then compact the flow's staging and target tables."""
    flow.refresh()
    sort_by = flow.spec.changes.keys if flow.spec.changes else [time_column]
    parallel_map(
        flow.lake.spark,
        lambda table: compact_by_date(table, time_column, "change_date", sort_by),
        {flow.staging.table, flow.target},
    )


def group_into_files(
    rows: DataFrame, date_column: str, rows_per_file: float
) -> DataFrame:
    """Repartition by date with one salt value per target file, spreading even duplicate rows."""
    keyed_df = rows.withColumn(
        "_date", coalesce(col(date_column).cast("string"), lit(""))
    )
    file_counts = keyed_df.groupBy("_date").agg(
        ceil(count("*") / rows_per_file).alias("_files")
    )
    file_number = pmod(xxhash64(spark_partition_id(), rows.columns[0]), col("_files"))
    return (
        lookup(keyed_df, materialize(file_counts), "_date")
        .withColumn("_file", file_number)
        .repartition(date_column, "_file")
        .select(rows.columns)
    )


def compact_plays(table: Table) -> DataFrame:
    """Compact a plays table and return row statistics and file counts per `play_date`."""
    compact_by_date(table, PLAYS.change_column, "play_date", [PLAYS.key])
    return (
        table.read()
        .select("*", "_metadata.file_path")
        .groupBy(to_date(PLAYS.change_column).alias("play_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("stream_id").alias("distinct_streams"),
            count_distinct(LOAD).alias("loads"),
            F.sum("listen_duration").alias("total_listen_duration"),
            count_distinct("file_path").alias("file_count"),
        )
    )
