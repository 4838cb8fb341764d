"""One-row-per-key versions of the dimensions, and whole-row deduplication.

The declared keys of the dimensions are not unique after a whole-row DISTINCT. These
operators pick one row per key with a total, deterministic order, so joining a fact to
them never multiplies rows. Each is one shuffle on the key plus a per-key window, or a
``max_by`` aggregate with partial aggregation where the pick is a plain maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows, NULLs equal, strings compared exactly."""
    return df.distinct()


def users_latest_level(events: DataFrame) -> DataFrame:
    """One row per user from their latest event: greatest ts (NULL lowest), then
    itemInSession, then level, firstName, lastName, gender (binary order, NULL lowest)."""
    order = F.struct(
        F.col("ts").isNotNull(), F.col("ts"),
        F.col("itemInSession").isNotNull(), F.col("itemInSession"),
        F.col("level").isNotNull(), F.col("level"),
        F.col("firstName").isNotNull(), F.col("firstName"),
        F.col("lastName").isNotNull(), F.col("lastName"),
        F.col("gender").isNotNull(), F.col("gender"))
    picked = (events.where(F.col("userId").isNotNull())
              .groupBy("userId")
              .agg(F.max_by(F.struct("firstName", "lastName", "gender", "level"), order).alias("p")))
    return picked.select(F.col("userId").alias("user_id"), F.col("p.firstName").alias("first_name"),
                         F.col("p.lastName").alias("last_name"), F.col("p.gender").alias("gender"),
                         F.col("p.level").alias("level"))


def songs_one_row(songs: DataFrame) -> DataFrame:
    """One row per song_id: its most frequent (title, artist_id, year, duration), ties to
    the smallest by title, artist_id, year, duration (NULLs last, binary order)."""
    combos = (songs.where(F.col("song_id").isNotNull())
              .groupBy("song_id", "title", "artist_id", "year", "duration")
              .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("song_id").orderBy(
        F.col("_n").desc(), F.col("title").asc_nulls_last(), F.col("artist_id").asc_nulls_last(),
        F.col("year").asc_nulls_last(), F.col("duration").asc_nulls_last())
    return (combos.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("song_id", "title", "artist_id", "year", "duration"))


def artists_one_row(songs: DataFrame) -> DataFrame:
    """One row per artist_id: prefer rows with both coordinates, then a non-blank location,
    then the most frequent (name, location, latitude, longitude); remaining ties to the
    smallest name, location, latitude, longitude (NULLs last, binary order)."""
    combos = (songs.where(F.col("artist_id").isNotNull())
              .groupBy("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
              .agg(F.count(F.lit(1)).alias("_n")))
    has_coords = F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()
    has_place = F.col("artist_location").isNotNull() & (F.trim(F.col("artist_location")) != "")
    w = Window.partitionBy("artist_id").orderBy(
        has_coords.desc(), has_place.desc(), F.col("_n").desc(),
        F.col("artist_name").asc_nulls_last(), F.col("artist_location").asc_nulls_last(),
        F.col("artist_latitude").asc_nulls_last(), F.col("artist_longitude").asc_nulls_last())
    return (combos.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")))
