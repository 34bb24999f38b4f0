"""Plays enriched with user attributes as of processing time."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tempolake.gold.change_flow import ChangeFlow
from tempolake.gold.tables import GOLD
from tempolake.lake import BatchLog, Lake
from tempolake.model import LOAD, USERS
from tempolake.operators.joins import lookup
from tempolake.streaming.live_table import LiveTable

CURRENT_USERS = replace(
    GOLD[USERS], target="dimuser_current", keep_history=False, rules={}
)


class EnrichedPlays(LiveTable):
    """Joins the play stream to the current user dimension. The output is append-only."""

    columns = (
        "stream_id BIGINT, load_no INT, user_id BIGINT, country STRING, subscription_type STRING, "
        "user_version_at TIMESTAMP_NTZ"
    )

    def __init__(self, lake: Lake):
        super().__init__(lake, BatchLog(lake, "gold", "enriched_plays"))
        self._users = ChangeFlow(lake, CURRENT_USERS)

    def refresh(self) -> None:
        """Refresh the user dimension, then append the plays that arrived since the last run."""
        self._users.refresh()
        super().refresh()

    def arrivals(self, plays: DataFrame) -> DataFrame:
        return plays.select("stream_id", LOAD, "user_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        users = self._users.read().select(
            "user_id",
            "country",
            "subscription_type",
            col("updated_at").alias("user_version_at"),
        )
        self.table.store_batch(batch_id, lookup(batch_df, users, "user_id", "left"))
