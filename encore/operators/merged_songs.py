"""Songs listed under several ids, merged into one, and statements that need every play once.

The catalogue sometimes lists one title by one artist under several song ids. The exact
match then turns one listening event into several plays. Here such ids form groups, each
keeps one id, and the catalogue is rewritten before it meets the events, so that the fact
is still built by a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from .components import linked_components
from .star import songplay_rows

CATALOGUE_KEYS = ["song_id", "artist_id", "title", "artist_name"]


def merged_song_ids(songs: DataFrame) -> DataFrame:
    """song_id, kept_song_id and kept_artist_id of every song with both ids, title and artist name.

    Ids that share a title and artist name belong together, also through a chain of such
    pairs. A group keeps its smallest song id, with the smallest artist id given to that song.
    Each id is linked with the first id of its title, so a popular title makes no pairs."""
    usable = songs.select(*CATALOGUE_KEYS).dropna().distinct()
    first = usable.groupBy("title", "artist_name").agg(F.min("song_id").alias("first_id"))
    links = usable.join(first, ["title", "artist_name"]).select("song_id", "first_id")
    groups = linked_components(links, "song_id", "first_id")
    artists = usable.groupBy(F.col("song_id").alias("component")).agg(F.min("artist_id").alias("kept_artist_id"))
    return groups.join(artists, "component").select(
        F.col("node").alias("song_id"), F.col("component").alias("kept_song_id"), "kept_artist_id")


def merged_songplay_rows(events: DataFrame, songs: DataFrame, merged: DataFrame) -> DataFrame:
    """The play fact without its key on merged ids: each matched listening event is one row."""
    catalogue = songs.select(*CATALOGUE_KEYS).dropna().join(merged, "song_id").select(
        F.col("kept_song_id").alias("song_id"), F.col("kept_artist_id").alias("artist_id"), "title", "artist_name")
    return songplay_rows(events, catalogue)


def artist_payout_shares(plays: DataFrame) -> DataFrame:
    """Per month and artist: paid plays, their listeners, and the subscriptions they earn.

    A listener with paid plays in a month brings one subscription, divided among the artists by
    that listener's plays. ``plays`` must hold each listening event once."""
    month = F.trunc(cal.utc_date("start_time"), "month").alias("month_start")
    counts = (plays.where(F.lower(F.trim("level")) == "paid")
              .groupBy(month, "user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays")))
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("month_start", "user_id"))
    return counts.withColumn("share", share).groupBy("month_start", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("share").alias("subscriptions"))
