"""Builders of the star schema from the two staging tables.

Each builder is a pure DataFrame function: scan, filter, project, whole-row DISTINCT.
DISTINCT covers the whole projected row, not the declared key, so a user seen at two
levels or an artist with two locations gets two rows; the one-row-per-key variants live
in ``encore.operators.conform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar as cal

PLAY_PAGE = "NextSong"


def play_events(events: DataFrame) -> DataFrame:
    """Valid play events: page exactly 'NextSong' with a time and a user, renamed.

    Repeated rows stay (one output row per kept input row)."""
    return (events
            .where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("userId").isNotNull())
            .select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
                    "song", "artist", F.col("sessionId").alias("session_id"), "location",
                    F.col("userAgent").alias("user_agent")))


def join_events_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every event matched to catalogue rows by exact title and artist name.

    A left outer equi-join: NULL keys never match, an event matching k rows gives k rows,
    one matching none gives one row with NULL ids."""
    cols = ["ts", "userId", "page", "song", "artist", "sessionId", "itemInSession"]
    s = (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
         .select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"), "song_id", "artist_id"))
    keyed = F.col("song").isNotNull() & F.col("artist").isNotNull()
    e = events.where(keyed).select(*cols)
    j = e.join(s, (e.song == s._title) & (e.artist == s._artist_name), "left").select(*cols, "song_id", "artist_id")
    # Events without both keys can match nothing. They skip the join: sent through a
    # shuffle they would all hash to one partition.
    unkeyed = events.where(~keyed).select(
        *cols, F.lit(None).cast("string").alias("song_id"), F.lit(None).cast("string").alias("artist_id"))
    return j.unionByName(unkeyed)


def _catalogue_keys(songs: DataFrame) -> DataFrame:
    """Distinct usable catalogue rows for the play match: both ids and both keys present.

    Deduplicating this small side before the join keeps repeated catalogue rows from
    multiplying events; the result is the same because the fact is distinct anyway."""
    return (songs
            .where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
                   & F.col("title").isNotNull() & F.col("artist_name").isNotNull())
            .select("title", "artist_name", "song_id", "artist_id")
            .distinct())


def songplay_rows(events: DataFrame, songs: DataFrame, range_partitioned: bool = False) -> DataFrame:
    """The play fact without its key: NextSong events with a time and a user, matched to
    catalogue rows by exact title and artist name, distinct over the eight columns.

    Every matched catalogue column must be non-NULL, so a left join would keep no
    unmatched event; the match is written as an inner join. With
    ``range_partitioned`` the matched rows are range-partitioned on the eight columns
    before DISTINCT, so a following sort on them (key numbering) needs no second shuffle
    of the fact."""
    e = events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()
                     & F.col("userId").isNotNull() & F.col("song").isNotNull()
                     & F.col("artist").isNotNull())
    s = _catalogue_keys(songs)
    j = e.join(s, (e.song == s.title) & (e.artist == s.artist_name), "inner")
    rows = j.select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
                    "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
                    F.col("userAgent").alias("user_agent"))
    if range_partitioned:
        rows = rows.repartitionByRange(*schemas.PLAY_COLUMNS)
    return rows.distinct()


def users_rows(events: DataFrame) -> DataFrame:
    """User dimension: distinct (id, names, gender, level) over all events with a user id."""
    return (events.where(F.col("userId").isNotNull())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def songs_rows(songs: DataFrame) -> DataFrame:
    """Song dimension: distinct (id, title, artist id, year, duration) where song_id is set."""
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration")
            .distinct())


def artists_rows(songs: DataFrame) -> DataFrame:
    """Artist dimension: distinct (id, name, location, latitude, longitude) where artist_id is set."""
    return (songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time_rows(events: DataFrame) -> DataFrame:
    """Time dimension: each distinct whole second holding an event, with calendar parts.

    Seconds are deduplicated before the parts are derived, so the parts are computed once
    per second. month and weekday are text, as declared."""
    seconds = (events.where(F.col("ts").isNotNull())
               .select(cal.second_of("ts").alias("start_time"))
               .distinct())
    st = F.col("start_time")
    return seconds.select(
        st, F.hour(st).alias("hour"), F.dayofmonth(st).alias("day"),
        F.weekofyear(st).alias("week"), F.month(st).cast("string").alias("month"),
        F.year(st).alias("year"), cal.weekday_sunday0(st).cast("string").alias("weekday"))


def epoch_to_timestamp(events: DataFrame) -> DataFrame:
    """Each distinct non-NULL ts with its whole-second TIMESTAMP_NTZ."""
    return (events.where(F.col("ts").isNotNull()).select("ts").distinct()
            .select("ts", cal.second_of("ts").alias("start_time")))


def conform(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Select a table's columns in registry order with the registry types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])
