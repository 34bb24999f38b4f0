"""Star schema joins between plays and their dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tempolake.operators.joins import JoinStep, star_join, materialize_for_joins
from tempolake.operators.scd import END_AT, START_AT, join_as_of


def plays_with_names(
    plays: DataFrame, users: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Enrich plays with user and track IDs and names, which are null when unmatched."""
    return star_join(
        [
            JoinStep(plays, "p", ["p.stream_id", "p.listen_duration"]),
            JoinStep(users, "u", ["u.user_id", "u.user_name"], "p.user_id = u.user_id"),
            JoinStep(
                tracks, "t", ["t.track_id", "t.track_name"], "p.track_id = t.track_id"
            ),
        ]
    )


def denormalize_plays(
    plays: DataFrame,
    users: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Enrich plays with reporting attributes of all four dimensions, joining artists via tracks."""
    play_columns = ["p.stream_id", "p.stream_timestamp", "p.listen_duration"]
    user_columns = ["u.country AS user_country", "u.subscription_type"]
    artist_columns = ["a.artist_id", "a.artist_name", "a.genre"]
    plays = materialize_for_joins(plays, users, tracks, artists, dates)
    return star_join(
        [
            JoinStep(plays, "p", play_columns),
            JoinStep(users, "u", user_columns, "p.user_id = u.user_id"),
            JoinStep(tracks, "t", ["t.track_name"], "p.track_id = t.track_id"),
            JoinStep(artists, "a", artist_columns, "t.artist_id = a.artist_id"),
            JoinStep(
                dates,
                "d",
                ["d.calendar_date", "d.weekday_name"],
                "p.date_key = d.date_key",
            ),
        ]
    )


def plays_with_versions(
    plays: DataFrame, user_history: DataFrame, track_history: DataFrame
) -> DataFrame:
    """Join each play to the user and track versions that were valid at its start time."""
    users = _select_versions(
        user_history, "user_id", "user_version_at", "country", "subscription_type"
    )
    tracks = _select_versions(
        track_history, "track_id", "track_version_at", "artist_id", "duration_sec"
    )
    plays = plays.select("stream_id", "stream_timestamp", "user_id", "track_id")
    plays = materialize_for_joins(plays, users, tracks)
    plays_with_users = join_as_of(plays, users, "user_id", "stream_timestamp")
    return join_as_of(
        plays_with_users, tracks, "track_id", "stream_timestamp", origin=plays
    )


def _select_versions(
    history: DataFrame, key: str, start_alias: str, *attributes: str
) -> DataFrame:
    return history.select(
        key, col(START_AT).alias(start_alias), *attributes, START_AT, END_AT
    )
