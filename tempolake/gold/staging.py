"""Staging tables for silver rows that pass data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tempolake.lake import BatchLog, Lake, Table
from tempolake.model import LOAD
from tempolake.operators.expectations import Rules, expect_or_drop, meets, meets_all
from tempolake.sources.literal import literal_frame
from tempolake.streaming.runner import resolve_checkpoint, run_batches

_METRICS_SCHEMA = (
    "batch_id BIGINT, load_no INT, rule_name STRING, passed BIGINT, failed BIGINT, "
    "rows_dropped BIGINT"
)


class Staging:
    """Writes valid rows to `<name>_staging` and data quality metrics to `<name>_expectations`.

    Metrics are grouped by load and rule within each batch, so they don't depend on run timing.
    If there is no `load_no` column, rows are counted per batch.
    """

    def __init__(self, lake: Lake, name: str, rules: Rules):
        self.rules = rules
        self.table = BatchLog(lake, "gold", f"{name}_staging")
        self._metrics = BatchLog(lake, "gold", f"{name}_expectations")
        self.outputs = [self.table, self._metrics]

    def refresh(self, source: Table) -> None:
        """Stage the rows that were appended to `source` since the last run."""

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.append(batch_df, batch_id)
            self.record_counts(batch_df, batch_id)

        run_batches(
            source.stream(), resolve_checkpoint([source], self.outputs), stage_batch
        )
        self.table.declare(source.schema)
        self.table.refresh_catalog()

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Stage a batch's valid rows exactly once and return them."""
        return self.table.append_batch(batch_id, expect_or_drop(batch_df, self.rules))

    def record_counts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's data quality metrics to `<name>_expectations` exactly once."""
        if not self.rules:
            return
        rule_metrics = [
            struct(
                lit(name).alias("rule_name"),
                count_if(meets(rule)).alias("passed"),
                count_if(~meets(rule)).alias("failed"),
            )
            for name, rule in self.rules.items()
        ]
        load_column = col(LOAD) if LOAD in batch_df.columns else lit(None)
        counts = batch_df.groupBy(load_column.cast("int").alias(LOAD)).agg(
            array(rule_metrics).alias("rules"),
            count_if(~meets_all(self.rules)).alias("rows_dropped"),
        )
        batch_id_column = lit(batch_id).cast("long").alias("batch_id")
        metrics_df = counts.select(
            batch_id_column, LOAD, inline("rules"), "rows_dropped"
        )
        self._metrics.store_batch(batch_id, metrics_df)

    def metrics(self) -> DataFrame:
        """Return pass and fail counts per load and rule, with each load's total dropped rows."""
        if not self._metrics.exists():
            return literal_frame(self.table.spark, [], _METRICS_SCHEMA)
        return self._metrics.read()
