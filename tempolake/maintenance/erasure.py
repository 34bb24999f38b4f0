"""Hard-delete all rows with the given keys from data files.

Each affected file is atomically replaced with its remaining rows, under the same name. Streams
track files by name, so they neither reprocess nor skip it. No other file is touched, and an
interrupted run loses no data and is completed by the next run.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from tempolake.lake import Draft, Location, Table
from tempolake.lake.erased_keys import filter_by_keys
from tempolake.operators.joins import fits_broadcast
from tempolake.parallel import parallel_map
from tempolake.sources.literal import empty_frame, literal_frame

_PATH = "erased_from_path"
_FILE = "erased_from_file"
_POSITION = "erased_from_position"
# Each task reads one whole file and writes its remaining rows to one file, without sorting first.
_FILE_PER_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxRecordsPerFile": "0",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


@dataclass(frozen=True)
class ErasureReport:
    """Row counts before and after an erasure, and the number of keys matched."""

    rows_before: int
    rows_after: int
    keys_erased: int

    @property
    def rows_erased(self) -> int:
        return self.rows_before - self.rows_after


def erase_keys(table: Table, key: str, keys: DataFrame) -> ErasureReport:
    """Delete rows whose `key` is in `keys` and return a report. Rows with a null key are kept."""
    ids = keys.select(key).distinct()
    table_df = table.read()
    rows_before = table_df.count()
    keys_erased = filter_by_keys(table_df, ids).select(key).distinct().count()
    erase_from_table(table, ids)
    return ErasureReport(rows_before, table.read().count(), keys_erased)


def erase_from_table(table: Table, ids: DataFrame) -> int:
    """Erase rows matching the single-column `ids` from a table's active and superseded files.

    Returns the number of rows erased from active files. Tables without that column are unchanged.
    """
    (key,) = ids.columns
    if key in table.partition_by:
        raise ValueError(
            f"{table.name} has the values of {key} in the names of its folders"
        )
    key_fields = [field for field in table.schema if field.name.lower() == key.lower()]
    if not key_fields:
        return 0
    if superseded_dirs := [
        old / "data" for old in table.superseded() if (old / "data").exists()
    ]:
        erase_from_files(superseded_dirs, StructType(key_fields), ids, table.home)
    erased_count = erase_from_files(
        [table.data], StructType(key_fields), ids, table.home
    )
    table.refresh_catalog()
    return erased_count


def erase_from_files(
    locations: Sequence[Location],
    key_schema: StructType,
    ids: DataFrame,
    work_dir: Location,
) -> int:
    """Erase `ids` from the Parquet files at or under `locations` and return the erased row count.

    Only the key column is read to find affected files. `work_dir` must be on the same file system.
    """
    spark = work_dir.spark
    reader = spark.read.schema(key_schema).option("recursiveFileLookup", True)
    stored_keys = reader.parquet(*(location.pattern for location in locations)).select(
        "*", "_metadata.file_path"
    )
    match_counts = Counter(
        dict(filter_by_keys(stored_keys, ids).groupBy("file_path").count().collect())
    )
    files = {path: Location(spark, unquote(path)) for path in match_counts}
    files_by_schema = {}
    for path, footer in zip(
        files, parallel_map(spark, Location.footer, files.values())
    ):
        files_by_schema.setdefault(footer.layout, {})[path] = files[path]
    for file_group in files_by_schema.values():
        _rewrite(file_group, ids, work_dir)
    return match_counts.total()


def _rewrite(files: Mapping[str, Location], ids: DataFrame, work_dir: Location) -> None:
    """Stage each file's remaining rows in their original order, then replace the file.

    Rows are shuffled only if `ids` is too large to broadcast.
    """
    spark = _create_rewrite_session(work_dir.spark)
    file_numbers = {path: number for number, path in enumerate(files)}
    file_numbers_df = literal_frame(
        spark, file_numbers.items(), f"{_PATH} STRING, {_FILE} INT"
    )
    df = spark.read.parquet(*(file.pattern for file in files.values()))
    metadata_columns = {
        _PATH: col("_metadata.file_path"),
        _POSITION: col("_metadata.row_index"),
    }
    numbered_df = (
        df.withColumns(metadata_columns)
        .join(broadcast(file_numbers_df), _PATH)
        .drop(_PATH)
    )
    retained_df = filter_by_keys(numbered_df, ids, "left_anti")
    if not fits_broadcast(ids):
        retained_df = retained_df.repartitionById(
            len(files), _FILE
        ).sortWithinPartitions(_FILE, _POSITION)
    with Draft(work_dir) as draft:
        draft.write_rows(retained_df.drop(_POSITION), [_FILE], packed=True)

        def replace_file(path: str) -> None:
            partition_dir = draft / f"{_FILE}={file_numbers[path]}"
            if not partition_dir.exists():
                partition_dir.write_rows(empty_frame(spark, df.schema))
            (replacement,) = partition_dir.files()
            files[path].take_content_of(replacement)

        parallel_map(spark, replace_file, files)


def _create_rewrite_session(spark: SparkSession) -> SparkSession:
    """Create a session with this one's config plus rewrite settings, isolated from other jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | _FILE_PER_PARTITION_SETTINGS).items():
        if inherited_conf.get(name) != value and session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
