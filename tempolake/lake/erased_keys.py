"""Track IDs erased from a lake so that later loads cannot reintroduce them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tempolake.lake.batch_log import BatchLog
from tempolake.lake.table import Lake
from tempolake.operators.joins import lookup

_LAYER, _PREFIX = "ops", "erased_"


def record_erased_ids(lake: Lake, key: str, ids: DataFrame) -> DataFrame:
    """Append new, non-null `key` values to `ops.erased_<key>` and return all recorded IDs."""
    registry = BatchLog(lake, _LAYER, _PREFIX + key.lower())
    ids = ids.select(key).dropna()
    registry.declare(ids.schema)
    registry.store_batch(
        (registry.last_batch() or 0) + 1, ids.subtract(registry.files())
    )
    return registry.files()


def load_erased_ids(lake: Lake, df: DataFrame) -> list[DataFrame]:
    """Return a DataFrame of erased IDs for each column of `df` that has an erasure table."""
    table_names = {_PREFIX + column.lower() for column in df.columns}
    folders = [
        folder
        for folder in (lake.root / _LAYER).children()
        if folder.name in table_names
    ]
    return [BatchLog(lake, _LAYER, folder.name).files() for folder in folders]


def drop_erased_rows(lake: Lake, df: DataFrame) -> DataFrame:
    """Drop rows that contain an erased ID."""
    for erased_ids in load_erased_ids(lake, df):
        df = filter_by_keys(df, erased_ids, "left_anti")
    return df


def filter_by_keys(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose key is in `ids`, or exclude them if `how` is `left_anti`.

    The join key is cast to the ID type, so IDs stored as strings also match.
    """
    (key_field,) = ids.schema
    keyed_df = df.withColumn("_id", col(key_field.name).try_cast(key_field.dataType))
    return lookup(keyed_df, ids.toDF("_id"), "_id", how).drop("_id")
