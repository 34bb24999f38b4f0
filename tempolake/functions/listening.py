"""Business rules for track durations, skips and listening sessions."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Inclusive duration bounds for a medium track, in seconds.
MEDIUM_TRACK_SECONDS = (150, 300)
# A play shorter than this many seconds counts as skipped.
SKIP_SECONDS = 30
# Maximum gap between the start times of a user's consecutive plays within a session.
SESSION_GAP = timedelta(minutes=30)


def duration_flag(seconds: Column) -> Column:
    """Bucket a track duration as `low`, `medium` or `high`. Null durations map to `high`."""
    min_seconds, max_seconds = MEDIUM_TRACK_SECONDS
    return (
        when(seconds < min_seconds, "low")
        .when(seconds <= max_seconds, "medium")
        .otherwise("high")
    )


def is_skip(listen_seconds: Column) -> Column:
    """Return whether a play was skipped, or false if its duration is null."""
    return coalesce(listen_seconds < SKIP_SECONDS, lit(False))
