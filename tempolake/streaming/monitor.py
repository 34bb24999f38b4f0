"""Run the silver streams continuously and monitor their data freshness."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tempolake.errors import extract_root_cause
from tempolake.ingest.bronze import Delivery
from tempolake.lake import Lake, Table
from tempolake.silver.stream import SilverBatch, SilverSpec, SilverStream
from tempolake.sources.literal import literal_frame

BATCH = "batch"
SUCCESS = "success"
STALL = "stall"
FAILURE = "failure"

_POLL_SECONDS = 0.5
_LOG_COLUMNS = (
    "table_name STRING, event STRING, logged_at TIMESTAMP_NTZ, backlog_rows BIGINT, "
    "batch_id BIGINT, rows_read BIGINT, rows_appended BIGINT, delay_seconds DOUBLE, detail STRING"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Event:
    """A completed micro-batch, or an alert that a stream has caught up, stalled or failed.

    logged_at: timestamp in UTC.
    backlog_rows: number of bronze rows not yet processed.
    delay_seconds: bronze-to-silver latency of the oldest delivery in the batch.
    """

    table_name: str
    event: str
    logged_at: datetime
    backlog_rows: int
    batch_id: int | None = None
    rows_read: int | None = None
    rows_appended: int | None = None
    delay_seconds: float | None = None
    detail: str | None = None


def log_alert(alert: Event) -> None:
    """Log an alert. This is the default alert handler."""
    logger.log(logging.INFO if alert.event == SUCCESS else logging.ERROR, "%s", alert)


class FreshnessMonitor:
    """Context manager that runs silver streams and logs their events to `ops.silver_freshness`."""

    def __init__(
        self,
        lake: Lake,
        specs: Sequence[SilverSpec],
        trigger: str = "10 seconds",
        stall_after: timedelta = timedelta(minutes=10),
        alert: Callable[[Event], None] = log_alert,
    ):
        self.alert = alert
        self._log = Table(lake, "ops", "silver_freshness")
        self._watches = [
            _StreamTracker(SilverStream(lake, spec), trigger, stall_after)
            for spec in specs
        ]
        self._running = ExitStack()

    def __enter__(self) -> "FreshnessMonitor":
        self._log.declare(StructType.fromDDL(_LOG_COLUMNS))
        with ExitStack() as stack:
            for tracker in self._watches:
                tracker.start()
                stack.callback(tracker.stop)
            self._running = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._running.close()

    def poll(self) -> list[Event]:
        """Log and return the events since the last poll, sending any alerts to the handler."""
        events = [event for tracker in self._watches for event in tracker.events()]
        if events:
            events_df = literal_frame(
                self._log.spark, map(astuple, events), _LOG_COLUMNS
            )
            self._log.append(events_df.coalesce(1))
        for event in events:
            if event.event != BATCH:
                self.alert(event)
        return events

    def watch(self, until_caught_up: bool = False) -> None:
        """Poll indefinitely, or optionally until no stream has a backlog. Raise if a stream fails."""
        while True:
            self.poll()
            if failed := [
                tracker.name for tracker in self._watches if tracker.state == FAILURE
            ]:
                raise RuntimeError(f"silver streams failed: {', '.join(failed)}")
            if until_caught_up and all(
                tracker.state == SUCCESS for tracker in self._watches
            ):
                return
            time.sleep(_POLL_SECONDS)

    def log(self) -> DataFrame:
        """Return all logged events."""
        return self._log.read()


class _StreamTracker:
    """Tracks the progress and state of a single running stream."""

    def __init__(self, stream: SilverStream, trigger: str, stall_after: timedelta):
        self.stream = stream
        self.name = stream.spec.table
        self.trigger = trigger
        self.stall_after = stall_after
        self.state = None
        self._last_batch_id = -1
        self._read: set[str] = set()
        self._waiting: dict[str, Delivery] = {}

    def start(self) -> None:
        self._read = self.stream.deliveries_read()
        self._last_progress = datetime.now(UTC)
        self.query = self.stream.start(self.trigger)

    def stop(self) -> None:
        self.query.stop()

    def events(self) -> Iterator[Event]:
        """Yield an event per unreported batch, then an alert if the stream's state has changed."""
        is_active = self.query.isActive
        for batch in self.stream.batches(self.query, after=self._last_batch_id):
            yield self._finish(batch)
        state, detail = self._diagnose() if is_active else self._after_stop()
        if state and state != self.state:
            yield self._event(state, detail=detail)
        self.state = state

    def _finish(self, batch: SilverBatch) -> Event:
        # A replayed batch that an earlier run already committed counts as reading no deliveries.
        processed = [
            delivery
            for delivery in self._backlog()
            if delivery.name in batch.deliveries
        ]
        self._read |= batch.deliveries
        self._last_batch_id, self._last_progress = batch.batch_id, batch.finished_at
        self.state = None
        oldest_written_at = min(
            (delivery.written_at for delivery in processed), default=batch.finished_at
        )
        return self._event(
            BATCH,
            batch_id=batch.batch_id,
            rows_read=_count_delivery_rows(processed),
            rows_appended=batch.rows_appended,
            delay_seconds=(batch.finished_at - oldest_written_at).total_seconds(),
        )

    def _diagnose(self) -> tuple[str | None, str | None]:
        backlog = self._backlog()
        if not backlog:
            return SUCCESS, "caught up with bronze"
        oldest_written_at = min(delivery.written_at for delivery in backlog)
        wait_time = datetime.now(UTC) - max(oldest_written_at, self._last_progress)
        if wait_time > self.stall_after:
            return STALL, f"rows are waiting, but no batch finished in {wait_time}"
        return None, None

    def _after_stop(self) -> tuple[str | None, str | None]:
        error = self.query.exception()
        return FAILURE, extract_root_cause(error) if error else "the stream was stopped"

    def _backlog(self) -> list[Delivery]:
        """Return pending deliveries, cached so that each one's statistics are computed only once."""
        pending = (
            delivery
            for delivery in self.stream.bronze.deliveries()
            if delivery.name not in self._read
        )
        self._waiting = {
            delivery.name: self._waiting.get(delivery.name, delivery)
            for delivery in pending
        }
        return list(self._waiting.values())

    def _event(self, event_type: str, **fields) -> Event:
        now = datetime.now(UTC).replace(tzinfo=None)
        return Event(
            self.name, event_type, now, _count_delivery_rows(self._backlog()), **fields
        )


def _count_delivery_rows(deliveries: Sequence[Delivery]) -> int:
    return sum(delivery.rows for delivery in deliveries)
