"""Validate plays and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tempolake.lake import BatchLog, Draft, Lake
from tempolake.operators.expectations import failed_rules
from tempolake.operators.joins import with_membership_flag

# Maps each violation name to the condition that a valid play must satisfy.
QUARANTINE_RULES = {
    "no_timestamp": "stream_timestamp IS NOT NULL",
    "bad_duration": "listen_duration >= 0",
    "unknown_user": "user_id_known",
    "unknown_track": "track_id_known",
    "unknown_date": "date_key_known",
}


def with_rule_violations(
    plays_df: DataFrame, users_df: DataFrame, tracks_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Add a `faults` column naming the rules each play violates, or null if the play is valid."""
    flagged_df = plays_df
    for key, dimension_df in {
        "user_id": users_df,
        "track_id": tracks_df,
        "date_key": dates_df,
    }.items():
        flagged_df = with_membership_flag(flagged_df, dimension_df, key, f"{key}_known")
    return flagged_df.select(
        *plays_df.columns, failed_rules(QUARANTINE_RULES).alias("faults")
    )


class Quarantine:
    """Routes valid rows to the table `<name>_clean` and all others to `<name>_quarantine`."""

    def __init__(self, lake: Lake, name: str):
        self.clean = BatchLog(lake, "gold", f"{name}_clean")
        self.faulty = BatchLog(lake, "gold", f"{name}_quarantine")

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Split a batch on its `faults` column, writing both tables' files in a single pass."""
        with Draft(self.clean.home) as temp_dir:
            temp_dir.write_rows(
                batch_df.withColumn("sound", col("faults").isNull()), ["sound"]
            )
            self.faulty.adopt_batch(batch_id, temp_dir / "sound=false", batch_df.schema)
            self.clean.adopt_batch(
                batch_id, temp_dir / "sound=true", batch_df.drop("faults").schema
            )
