"""Play counts and listening time per hour and device."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tempolake.functions.calendar import hour_start
from tempolake.lake import BatchLog, KeyedTable, Lake
from tempolake.model import LOAD
from tempolake.operators.joins import lookup
from tempolake.streaming.live_table import LiveTable

_KEYS = ["hour_start", "device_type"]
_MEAN_COMPONENTS = ["seconds", "timed_streams"]


class HourlyDevices(LiveTable):
    """Merges each micro-batch of plays into hourly totals, dropping data behind the watermark.

    A load's watermark is the maximum event time of all lower-numbered loads minus `lateness`, so
    each load's maximum is stored. Spark's built-in watermark advances per micro-batch, which would
    make the result depend on when runs stop and how many loads each run processes.
    """

    columns = (
        "hour_start TIMESTAMP_NTZ, device_type STRING, total_streams BIGINT, "
        "avg_listen_duration DOUBLE, seconds BIGINT, timed_streams BIGINT"
    )

    def __init__(self, lake: Lake, lateness: timedelta = timedelta(hours=24)):
        table = KeyedTable(
            lake,
            "gold",
            "hourly_devices",
            _KEYS,
            _aggregate_counts,
            hidden=_MEAN_COMPONENTS,
        )
        self.lateness = lateness
        self._loads = BatchLog(lake, "gold", "hourly_devices_loads")
        super().__init__(lake, table, [self._loads])

    def arrivals(self, plays: DataFrame) -> DataFrame:
        projected_df = plays.select(
            LOAD, "stream_timestamp", "device_type", "listen_duration"
        )
        return projected_df.dropna(subset="stream_timestamp")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        played_at = col("stream_timestamp")
        listen_duration = col("listen_duration")
        load_totals = self._loads.append_batch(
            batch_id,
            batch_df.groupBy(
                LOAD, hour_start(played_at).alias("hour_start"), "device_type"
            ).agg(
                count("*").alias("total_streams"),
                F.sum(listen_duration).alias("seconds"),
                count(listen_duration).alias("timed_streams"),
                F.max(played_at).alias("newest"),
            ),
        )
        watermark = col("horizon")
        hour_end = col("hour_start") + lit(timedelta(hours=1))
        is_on_time = watermark.isNull() | (hour_end > watermark)
        self.table.merge(
            batch_id,
            lookup(load_totals, self._horizons(), LOAD, "left_semi", is_on_time),
        )

    def _horizons(self) -> DataFrame:
        """Return each load's watermark. Hours ending at or before it are dropped from that load."""
        prior_loads_window = Window.orderBy(LOAD).rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermark = F.max(F.max("newest")).over(prior_loads_window) - lit(self.lateness)
        return self._loads.files().groupBy(LOAD).agg(watermark.alias("horizon"))


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("total_streams", *_MEAN_COMPONENTS)]
    mean = try_divide(*map(F.sum, _MEAN_COMPONENTS)).alias("avg_listen_duration")
    return counts.groupBy(_KEYS).agg(*sums, mean)
