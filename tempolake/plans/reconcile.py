"""Reconcile a table's layers against its source."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, lit, struct
from pyspark.sql.types import StructType

from tempolake.gold.change_flow import open_flow
from tempolake.ingest.bronze import Bronze
from tempolake.lake import Lake
from tempolake.operators import scd
from tempolake.operators.narrowing import prefilter_by_keys
from tempolake.operators.ranking import first_per_key
from tempolake.operators.stacking import union_with_label
from tempolake.plans.refresh import TablePlan
from tempolake.scratch import materialize
from tempolake.silver.stream import SilverStream


def count_rows_by_layer(lake: Lake, plan: TablePlan, source_df: DataFrame) -> DataFrame:
    """Return one row with a table's row count per layer and its closed version count in gold."""
    layers = _read_all_layers(lake, plan, source_df)
    gold_df = layers["gold"]
    layers["closed"] = (
        scd.closed_versions(gold_df) if plan.gold.keep_history else gold_df.limit(0)
    )
    labeled_df = union_with_label(
        {name: df.select() for name, df in layers.items()}, "layer"
    )
    return labeled_df.agg(
        *(count_if(col("layer") == name).alias(f"{name}_rows") for name in layers)
    )


def find_keys_missing_from_gold(
    lake: Lake, plan: TablePlan, source_df: DataFrame
) -> DataFrame:
    """Return keys whose latest source row is missing from gold, with the `last_layer` it reached.

    Matching row counts can hide a dropped update, so this compares values. A row that stopped at
    the source was skipped by the watermark or has no change timestamp, one that stopped at bronze
    was deduplicated, and one that stopped at silver failed a rule. If none of a key's rows has a
    change timestamp, the last one is used.

    Only the source and gold are fully shuffled. Unmatched source rows are then looked up across
    all layers in a single aggregation.
    """
    change_spec = plan.gold.changes
    clean = plan.silver.clean
    if change_spec is None:
        raise ValueError(f"{plan.ingest.table} has no keys to be compared by")
    tie_breakers = [name for name in change_spec.tie_break if name in source_df.columns]
    latest_first = [
        desc_nulls_last(name) for name in (change_spec.sequence_by, *tie_breakers)
    ]
    layers = _read_all_layers(
        lake, plan, first_per_key(source_df, change_spec.keys, latest_first)
    )
    if clean:
        layers |= {name: clean(layers[name]) for name in ("source", "bronze")}
    compare_columns = layers["source"].drop(*tie_breakers).columns
    latest_df = layers["source"].select(compare_columns)
    unmatched_df = materialize(
        _find_unmatched_rows(latest_df, layers["gold"], change_spec.keys)
    )
    source_layer_df, *stored_dfs = (
        df.select(*compare_columns, lit(depth).alias("_depth"))
        for depth, df in enumerate((layers | {"source": unmatched_df}).values())
    )
    return (
        source_layer_df.union(
            prefilter_by_keys(
                reduce(DataFrame.union, stored_dfs),
                unmatched_df.select(*change_spec.keys),
            )
        )
        .groupBy(*compare_columns)
        .agg(F.min("_depth").alias("_first"), F.max("_depth").alias("_last"))
        .filter((col("_first") == 0) & (col("_last") < len(layers) - 1))
        .select(*change_spec.keys, lit(list(layers))[col("_last")].alias("last_layer"))
    )


def read_stored_layers(
    lake: Lake, plan: TablePlan, source_schema: StructType
) -> dict[str, tuple[str, DataFrame]]:
    """Map each stored layer of a table to its qualified table name and DataFrame."""
    flow = open_flow(lake, plan.gold)
    name = plan.ingest.table
    target = plan.gold.target
    return {
        "bronze": (f"bronze.{name}", Bronze(lake, name).read(source_schema)),
        "silver": (
            f"silver.{plan.silver.table}",
            SilverStream(lake, plan.silver).read(),
        ),
        "staging": (f"gold.{target}_staging", flow.staged()),
        "gold": (f"gold.{target}", flow.read()),
    }


def _find_unmatched_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows missing from `other_df`, plus any a join can't compare (null keys or maps)."""
    if any("map<" in dtype for _, dtype in df.dtypes):
        return df
    common_schema = df.union(other_df.select(df.columns)).schema
    row_struct = struct(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in common_schema
        )
    )
    key_aliases = {key: f"_other_{key}" for key in keys}
    other_df = other_df.select(
        *(col(key).alias(key_aliases[key]) for key in keys), row_struct.alias("_other")
    )
    # Use `between` because an equality predicate would become a join key, reshuffling rows that
    # are already partitioned by their keys.
    is_equal = row_struct.between(col("_other"), col("_other"))
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return df.join(other_df.hint("merge"), [*key_conditions, is_equal], "left_anti")


def _read_all_layers(
    lake: Lake, plan: TablePlan, source_df: DataFrame
) -> dict[str, DataFrame]:
    stored_layers = read_stored_layers(lake, plan, source_df.schema)
    return {"source": source_df} | {
        layer: df for layer, (_, df) in stored_layers.items()
    }
