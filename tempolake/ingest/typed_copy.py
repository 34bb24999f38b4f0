"""Load a feed with string-encoded numbers and timestamps into typed bronze tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tempolake.ingest.bronze import Bronze
from tempolake.lake import Lake
from tempolake.operators.conform import cast_or_reject


def typed_copy(
    lake: Lake,
    table: str,
    df: DataFrame,
    schema: StructType,
    max_lengths: Mapping[str, int],
) -> tuple[Bronze, Bronze]:
    """Write successfully cast rows to `<table>` and the rest, unchanged, to `<table>_rejected`."""
    accepted = Bronze(lake, table)
    rejected = Bronze(lake, f"{table}_rejected")
    valid_df, invalid_df = cast_or_reject(df, schema, max_lengths)
    # Write rejected rows first so a failure between the writes leaves the main table unchanged.
    rejected.publish(invalid_df)
    accepted.publish(valid_df)
    return accepted, rejected
