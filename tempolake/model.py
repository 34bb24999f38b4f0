"""Data model of the music streaming service: a star schema of plays and four auxiliary feeds.

Every table is a change log. `load_no` identifies the delivery a row arrived in. Within one
delivery of a star table, each key has a single version, though the row may be duplicated.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tempolake.operators.scd import ChangeSpec

LOAD = "load_no"
# Placeholder for when there are no deliveries, so that a job still runs and creates its tables.
EMPTY_LOAD = 0


@dataclass(frozen=True)
class Feed:
    """A named input and its declared schema."""

    name: str
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


@dataclass(frozen=True)
class StarTable(Feed):
    """A dimension or fact table, with its primary key and change time column."""

    key: str
    change_column: str

    @property
    def changes(self) -> ChangeSpec:
        """The CDC spec, which orders each key's rows by change time, then by load number."""
        return ChangeSpec(
            keys=(self.key,), sequence_by=self.change_column, tie_break=(LOAD,)
        )


USERS = StarTable(
    "dim_user",
    "user_id BIGINT, user_name STRING, country STRING, subscription_type STRING, "
    "start_date DATE, end_date DATE, updated_at TIMESTAMP_NTZ, load_no INT",
    key="user_id",
    change_column="updated_at",
)
ARTISTS = StarTable(
    "dim_artist",
    "artist_id BIGINT, artist_name STRING, genre STRING, country STRING, "
    "updated_at TIMESTAMP_NTZ, load_no INT",
    key="artist_id",
    change_column="updated_at",
)
TRACKS = StarTable(
    "dim_track",
    "track_id BIGINT, track_name STRING, artist_id BIGINT, album_name STRING, duration_sec INT, "
    "release_date DATE, updated_at TIMESTAMP_NTZ, load_no INT",
    key="track_id",
    change_column="updated_at",
)
DATES = StarTable(
    "dim_date",
    "date_key BIGINT, calendar_date DATE, day_num INT, month_num INT, year_num INT, "
    "weekday_name STRING, load_no INT",
    key="date_key",
    change_column="calendar_date",
)
PLAYS = StarTable(
    "fact_stream",
    "stream_id BIGINT, user_id BIGINT, track_id BIGINT, date_key BIGINT, listen_duration INT, "
    "device_type STRING, stream_timestamp TIMESTAMP_NTZ, load_no INT",
    key="stream_id",
    change_column="stream_timestamp",
)
STAR = (USERS, ARTISTS, TRACKS, DATES, PLAYS)

LANDING = Feed(
    "stream_landing",
    "stream_id BIGINT, user_id BIGINT, track_id BIGINT, date_key STRING, listen_duration STRING, "
    "device_type STRING, stream_timestamp STRING, app_version STRING, "
    "client_info STRUCT<os_name: STRING, locale_tag: STRING>, play_tags ARRAY<STRING>, "
    "load_no INT",
)
CONTACTS = Feed("user_contact", "contact_id BIGINT, user_id BIGINT, email STRING")
USER_DELETES = Feed(
    "user_delete", "user_id BIGINT, deleted_at TIMESTAMP_NTZ, load_no INT"
)
PLAY_DELETES = Feed(
    "stream_delete", "stream_id BIGINT, deleted_at TIMESTAMP_NTZ, load_no INT"
)
