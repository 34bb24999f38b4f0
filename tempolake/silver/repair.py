"""Repair silver tables whose stored schema contains columns from another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tempolake.lake import Lake
from tempolake.parallel import parallel_map
from tempolake.silver.stream import SilverSpec, SilverStream
from tempolake.sources.literal import literal_frame


def foreign_columns(stream: SilverStream) -> list[str]:
    """Return the sorted silver columns that come from neither bronze nor the cleaning step."""
    expected_columns = {name.lower() for name in stream.expected_schema().names}
    return sorted(
        name for name in stream.read().columns if name.lower() not in expected_columns
    )


def repair_silver(lake: Lake, specs: Sequence[SilverSpec]) -> DataFrame:
    """Rebuild tables with unexpected columns from bronze, and return a status row for every table.

    Bronze and healthy tables are left unchanged. If the job is interrupted, the next regular
    refresh completes the rebuild. Gold tables detect it and are rebuilt on their next refresh.
    """

    def repair_table(spec: SilverSpec) -> tuple:
        stream = SilverStream(lake, spec)
        unexpected_columns = foreign_columns(stream)
        if unexpected_columns:
            stream.table.start_over()
            stream.refresh()
        silver_df = stream.read()
        columns = ",".join(sorted(silver_df.columns))
        return (
            spec.table,
            ",".join(unexpected_columns),
            bool(unexpected_columns),
            columns,
            silver_df.count(),
        )

    return literal_frame(
        lake.spark,
        parallel_map(lake.spark, repair_table, specs),
        "table_name STRING, foreign_columns STRING, rebuilt BOOLEAN, columns_after STRING, "
        "rows_after BIGINT",
    )
