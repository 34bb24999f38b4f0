"""Popularity reports: top artists, genre shares and the weekly chart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    row_number,
    struct,
)

from tempolake.functions.calendar import week_start
from tempolake.gold.kpis import chart
from tempolake.operators.joins import lookup
from tempolake.operators.partitioning import repartition_by_size
from tempolake.scratch import materialize


def get_track_genres(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the `genre` of each track with a known artist. Expects current dimension rows."""
    genres = artists.select("artist_id", "genre")
    return lookup(tracks.select("track_id", "artist_id"), genres, "artist_id").drop(
        "artist_id"
    )


def rank_artists_by_country(
    plays: DataFrame, users: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the most played artists in each listener country, with their listener counts.

    Both aggregations have nearly as many groups as plays, so partitions are sized by row count.
    """
    plays = materialize(plays.select("user_id", "track_id").dropna())
    play_count = plays.count()
    countries = users.select("user_id", "country")
    track_artists = tracks.select("track_id", "artist_id").join(
        artists, "artist_id", "left_semi"
    )
    artist_plays = lookup(plays, materialize(track_artists), "track_id").drop(
        "track_id"
    )
    listener_keys = ("user_id", "artist_id")
    chart_keys = ("country", "artist_id")
    per_listener = materialize(
        repartition_by_size(artist_plays, play_count, *listener_keys)
        .groupBy(*listener_keys)
        .count()
    )
    counts = (
        repartition_by_size(
            lookup(per_listener, countries, "user_id"),
            per_listener.count(),
            *chart_keys
        )
        .groupBy(*chart_keys)
        .agg(F.sum("count").alias("total_streams"), count("*").alias("listeners"))
    )
    top_artists = chart(counts, ["country"], "artist_id")
    return top_artists.join(
        artists.select("artist_id", "artist_name"), "artist_id"
    ).select(
        "country", "artist_id", "artist_name", "total_streams", "listeners", "rank"
    )


def compute_genre_shares(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute weekly plays, listeners and play share per genre. Unknown genres group under null."""
    week_total = F.sum("total_streams").over(Window.partitionBy("week_start"))
    return (
        lookup(plays, genres, "track_id", "left")
        .groupBy(week_start("stream_timestamp").alias("week_start"), "genre")
        .agg(
            count("*").alias("total_streams"),
            count_distinct("user_id").alias("listeners"),
        )
        .withColumn("share", col("total_streams") / week_total)
    )


def compute_chart_movement(plays: DataFrame) -> DataFrame:
    """Build the weekly chart with each entry's prior-week rank and cumulative weeks on chart."""
    counts = materialize(
        plays.filter(col("track_id").isNotNull())
        .groupBy(week_start("stream_timestamp").alias("week_start"), "track_id")
        .agg(count("*").alias("total_streams"))
    )
    entries = chart(counts, ["week_start"])
    weeks_on_chart = row_number().over(
        Window.partitionBy("track_id").orderBy("week_start")
    )
    ranked = entries.join(
        _compute_previous_ranks(entries, counts), ["week_start", "track_id"], "left"
    )
    return ranked.withColumn("weeks_on_chart", weeks_on_chart)


def _compute_previous_ranks(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each chart entry's prior-week rank, even if it was outside the chart.

    A track's rank is the number of tracks that sort at or before it. Counting these for the few
    chart entries avoids sorting each week's entire catalog in a single task.
    """
    sort_key = struct((-col("total_streams")).alias("behind"), "track_id")
    previous_week = counts.select(
        date_add("week_start", 7).alias("week_start"),
        "track_id",
        sort_key.alias("standing"),
    )
    entry_sort_keys = previous_week.join(
        entries, ["week_start", "track_id"], "left_semi"
    )
    all_sort_keys = previous_week.select("week_start", col("standing").alias("rival"))
    return (
        lookup(
            all_sort_keys,
            entry_sort_keys,
            "week_start",
            condition=col("rival") <= col("standing"),
        )
        .groupBy("week_start", "track_id")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
