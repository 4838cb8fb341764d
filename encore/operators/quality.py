"""Data-quality checks: NOT NULL guards, duplicate keys, NULL counts, byte-length checks,
orphan keys, unmatched plays, catalogue conflicts and repeated events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar as cal
from ..functions.text import utf8_bytes
from .star import PLAY_PAGE


class ConstraintViolation(RuntimeError):
    """A write would store a NULL in a NOT NULL column."""


def guard_not_null(df: DataFrame, columns) -> DataFrame:
    """Make any NULL in ``columns`` fail the job when the rows are computed.

    The guard sits in the write projection, so a failing write stops before it commits
    and leaves the target unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in columns:
            c = F.coalesce(c, F.raise_error(F.lit(f"NOT NULL constraint violated: {f.name}"))
                           .cast(f.dataType)).alias(f.name)
        out.append(c)
    return df.select(*out)


def null_report(events: DataFrame, songs: DataFrame) -> DataFrame:
    """NULL counts of the staging columns that feed required star columns, one pass per table."""
    ev = events.agg(F.count_if(F.col("ts").isNull()).alias("ts"),
                    F.count_if(F.col("userId").isNull()).alias("userId"),
                    F.count(F.lit(1)).alias("_total"))
    so = songs.agg(F.count_if(F.col("song_id").isNull()).alias("song_id"),
                   F.count_if(F.col("artist_id").isNull()).alias("artist_id"),
                   F.count(F.lit(1)).alias("_total"))

    def unpivot(df, table, cols):
        return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols
        ])).alias("r"), F.col("_total").alias("rows_total")).select(
            "table_name", "r.column_name", "r.null_count", "rows_total")

    return unpivot(ev, "staged_events", ["ts", "userId"]).unionByName(
        unpivot(so, "staged_songs", ["song_id", "artist_id"]))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row, with the row count, key rendered as text."""
    dtype = dict(df.dtypes)[key]
    return (df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    (F.date_format("_k", "yyyy-MM-dd HH:mm:ss") if dtype.startswith("timestamp")
                     else F.col("_k").cast("string")).alias("key_value"),
                    "row_count"))


def string_length_violations(tables: dict[str, tuple[DataFrame, schemas.TableSpec]]) -> DataFrame:
    """Per table and text column: rows whose UTF-8 byte length exceeds the declared limit,
    and the longest value's length. One aggregation pass per table."""
    parts = []
    for table_name, (df, spec) in tables.items():
        cols = [c for c in spec.names if spec.text_limit(c) is not None]
        aggs = []
        for c in cols:
            n = utf8_bytes(c)
            aggs += [F.count_if(n > spec.text_limit(c)).alias(f"v_{c}"), F.max(n).alias(f"m_{c}")]
        agg = df.agg(*aggs)
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"v_{c}").alias("violations"),
                     F.col(f"m_{c}").cast("int").alias("max_bytes")) for c in cols])).alias("r"))
        parts.append(rows.select(F.lit(table_name).alias("table_name"), "r.*")
                     .where(F.col("violations") > 0))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(fact: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact keys missing from their dimension, with the number of fact rows carrying each.

    Fact keys are counted first (a partial aggregate per key), then anti-joined against
    the distinct dimension keys, so the join sees one row per key."""
    checks = [
        ("users", "user_id", users.select(F.col("user_id").alias("k"))),
        ("songs", "song_id", songs.where(F.col("song_id").isNotNull()).select(F.col("song_id").alias("k"))),
        ("artists", "artist_id", songs.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("k"))),
    ]
    parts = []
    for dim, col, keys in checks:
        counted = fact.groupBy(F.col(col).alias("k")).agg(F.count(F.lit(1)).alias("plays"))
        missing = counted.join(keys.distinct(), "k", "left_anti")
        parts.append(missing.select(F.lit(dim).alias("dimension"), F.col("k").cast("string").alias("key_value"), "plays"))
    return reduce(DataFrame.unionByName, parts)


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Play events the fact drops, with the first reason: no_song, no_match or no_ids."""
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("userId").isNotNull())
    # One row per catalogue (title, artist_name): whether any matching row carries both ids.
    cat = (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
           .groupBy("title", "artist_name")
           .agg(F.max(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).alias("_usable")))
    # Plays without both keys skip the join (their reason needs no catalogue row).
    keyed = F.col("song").isNotNull() & F.col("artist").isNotNull()
    k = plays.where(keyed)
    j = k.join(cat, (k.song == cat.title) & (k.artist == cat.artist_name), "left").unionByName(
        plays.where(~keyed).select(*plays.columns, F.lit(None).cast("string").alias("title"),
                                   F.lit(None).cast("string").alias("artist_name"),
                                   F.lit(None).cast("boolean").alias("_usable")))
    reason = (F.when(F.col("song").isNull() | F.col("artist").isNull(), "no_song")
              .when(F.col("_usable").isNull(), "no_match")
              .when(~F.col("_usable"), "no_ids"))
    return (j.select("ts", "userId", "sessionId", "itemInSession", "song", "artist", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def catalogue_title_conflicts(songs: DataFrame, events: DataFrame) -> DataFrame:
    """(title, artist_name) pairs with two or more song ids, and the plays they multiply."""
    conflicts = (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                             & F.col("song_id").isNotNull())
                 .groupBy("title", "artist_name")
                 .agg(F.countDistinct("song_id").alias("song_ids"))
                 .where(F.col("song_ids") >= 2))
    plays = (events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & F.col("userId").isNotNull())
             .groupBy(F.col("song").alias("title"), F.col("artist").alias("artist_name"))
             .agg(F.count(F.lit(1)).alias("plays")))
    return (conflicts.join(plays, ["title", "artist_name"], "left")
            .select("title", "artist_name", "song_ids", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays")))


def repeated_events(events: DataFrame) -> DataFrame:
    """Event identities (user, session, ts, page, song, artist) logged two or more times,
    with copies and the number of distinct whole-row variants. NULLs group together."""
    ident = ["userId", "sessionId", "ts", "page", "song", "artist"]
    variants = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy(*ident)
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") >= 2))


def late_lines(loaded: DataFrame, threshold_ms: int = 7_200_000) -> DataFrame:
    """Loaded log lines whose file landed more than ``threshold_ms`` after the event time."""
    arrival_ms = cal.ntz_epoch_millis("file_time")
    return (loaded.where(F.col("ts").isNotNull())
            .select("log_file", "line_no", "ts", (arrival_ms - F.col("ts")).alias("lateness_ms"))
            .where(F.col("lateness_ms") > threshold_ms))


def differing_plays(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per (start_time, user_id, song_id, artist_id) that two versions of the play fact do not
    hold alike: status and row counts. Keys are ignored; NULLs and repeated rows compare equal."""
    keys = ["start_time", "user_id", "song_id", "artist_id"]
    side = lambda df, a, b: df.select(*schemas.PLAY_COLUMNS, F.lit(a).alias("a"), F.lit(b).alias("b"))
    rows = side(stored, 1, 0).unionByName(side(rebuilt, 0, 1)).groupBy(*schemas.PLAY_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    plays = rows.groupBy(*keys).agg(F.sum("a").alias("stored_rows"), F.sum("b").alias("rebuilt_rows"), F.bool_or(F.col("a") != F.col("b")).alias("differ"))
    status = F.when(F.col("rebuilt_rows") == 0, "only_stored").when(F.col("stored_rows") == 0, "only_rebuilt").otherwise("changed")
    return plays.where("differ").select(*keys, status.alias("status"), "stored_rows", "rebuilt_rows")
