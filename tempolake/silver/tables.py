"""Cleaning transformations and specs for the silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tempolake.functions.listening import duration_flag
from tempolake.functions.text import hyphens_to_spaces, upper_case
from tempolake.model import ARTISTS, DATES, LOAD, PLAYS, TRACKS, USERS, StarTable
from tempolake.silver.stream import SilverSpec


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Add the `durationFlag` length category and replace hyphens in track names with spaces."""
    return tracks.withColumns(
        {
            "track_name": hyphens_to_spaces("track_name"),
            "durationFlag": duration_flag(col("duration_sec")),
        }
    )


def upper_names(users: DataFrame) -> DataFrame:
    """Convert user names to uppercase. The default silver table leaves names unchanged."""
    return users.withColumn("user_name", upper_case("user_name"))


def _build_dedup_spec(table: StarTable) -> SilverSpec:
    return SilverSpec(
        table.name, unique_by=(table.key,), first_by=(LOAD,), declared=table.ddl
    )


SILVER = {
    USERS: _build_dedup_spec(USERS),
    ARTISTS: _build_dedup_spec(ARTISTS),
    TRACKS: SilverSpec(TRACKS.name, clean=clean_tracks, declared=TRACKS.ddl),
    DATES: SilverSpec(DATES.name, declared=DATES.ddl),
    PLAYS: SilverSpec(PLAYS.name, declared=PLAYS.ddl),
}
