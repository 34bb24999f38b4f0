"""Deduplication that keeps the first row per key across micro-batches and restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tempolake.lake import BatchLog
from tempolake.operators.narrowing import prefilter_by_keys
from tempolake.operators.ranking import first_per_key, first_per_new_key


def deduplicate_batch(
    batch_df: DataFrame,
    batch_id: int,
    target: BatchLog,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first row per key by `order_by`, excluding keys in earlier batches of `target`.

    The target table itself serves as the deduplication state. Spark's streaming `dropDuplicates`
    would store every key again in its state store, send all duplicates of a key to one task, and
    keep an arbitrary row when a run catches up on several deliveries. Only existing keys that may
    also occur in the batch are shuffled.
    """
    if not target.exists():
        return first_per_key(batch_df, keys, order_by)
    existing_keys = prefilter_by_keys(
        target.before(batch_id).select(*keys), batch_df.select(*keys)
    )
    return first_per_new_key(batch_df, existing_keys, keys, order_by)


def append_deduplicated(
    batch_df: DataFrame,
    batch_id: int,
    target: BatchLog,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Append the result of `deduplicate_batch` to `target` and return the appended rows."""
    return target.append_batch(
        batch_id, deduplicate_batch(batch_df, batch_id, target, keys, order_by)
    )
