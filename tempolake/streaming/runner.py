"""Helpers for starting streaming queries that resume from a checkpoint.

With a `trigger_interval`, such as "10 seconds", a query keeps running on a processing-time
trigger. Without one, it processes all available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tempolake.lake import Location, Table

BatchHandler = Callable[[DataFrame, int], object]


def get_checkpoint_root(table: Table) -> Location:
    """Return the checkpoint root for the stream that populates `table` from other tables."""
    return table.home / "checkpoints"


def resolve_checkpoint(sources: Sequence[Table], outputs: Sequence[Table]) -> Location:
    """Return the checkpoint for a stream from `sources` to `outputs`, under the first output.

    A rebuilt source re-emits all its rows. To avoid double counting, the outputs are then reset
    and a new checkpoint is used.
    """
    checkpoint_root = get_checkpoint_root(outputs[0])
    checkpoint = checkpoint_root / "-".join(source.folder.name for source in sources)
    if not checkpoint.exists() and checkpoint_root.exists():
        for table in outputs:
            table.start_over()
    return checkpoint


def start_batches(
    stream_df: DataFrame,
    checkpoint: Location,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query. `handler` must be idempotent, as the last batch may be replayed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.uri).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()


def run_batches(
    stream_df: DataFrame, checkpoint: Location, handler: BatchHandler
) -> None:
    """Run `handler` on all data that arrived since the last run and wait for completion."""
    start_batches(stream_df, checkpoint, handler).awaitTermination()
