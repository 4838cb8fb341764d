"""Where raw log lines end up on their way into the play fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .star import PLAY_PAGE


def log_balance(parsed: DataFrame, songs: DataFrame) -> DataFrame:
    """Per delivery day and outcome: lines, and the fact rows that they are the first to give.

    ``parsed`` holds one row per log line as ``parse_event_lines`` returns it, with a unique
    ``line_id`` and stored, so that the ids are fixed; ``songs`` is the loaded catalogue. The first
    outcome that applies counts: blank, quarantined, not_play, no_time, no_user, no_song,
    repeated (earlier lines gave all its fact rows), in_fact."""
    day = F.to_date("file_time").alias("delivery_day")
    catalogue = songs.select("title", "artist_name", "song_id", "artist_id").dropna().distinct()
    early = (F.when(F.col("blank"), "blank").when(F.col("reason").isNotNull(), "quarantined")
             .when(~F.equal_null(F.col("page"), F.lit(PLAY_PAGE)), "not_play").when(F.col("ts").isNull(), "no_time")
             .when(F.col("userId").isNull(), "no_user").when(F.col("song").isNull() | F.col("artist").isNull(), "no_song"))
    lines = parsed.withColumn("outcome", early)
    decided = lines.where(F.col("outcome").isNotNull()).groupBy(day, "outcome").agg(F.count(F.lit(1)).alias("lines"))

    plays = lines.where(F.col("outcome").isNull()).drop("outcome")
    titles = catalogue.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.lit("repeated").alias("found")).distinct()
    matched = (plays.join(titles, ["song", "artist"], "left")
               .groupBy(day, F.coalesce("found", F.lit("no_song")).alias("outcome")).agg(F.count(F.lit(1)).alias("lines")))

    rows = plays.join(catalogue, (plays.song == catalogue.title) & (plays.artist == catalogue.artist_name)).select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        F.struct("file_time", "log_file", "line_no", "line_id").alias("line"))
    first = rows.groupBy(*schemas.PLAY_COLUMNS).agg(F.min("line").alias("line"))
    in_fact = (first.groupBy("line.line_id", "line.file_time").agg(F.count(F.lit(1)).alias("fact_rows"))
               .groupBy(day).agg(F.count(F.lit(1)).alias("lines"), F.sum("fact_rows").alias("fact_rows")))
    # Matched lines count as repeated until they turn out to be the first to give a fact row.
    none = F.lit(0).cast("bigint").alias("fact_rows")
    changes = (decided.unionByName(matched).select("delivery_day", "outcome", "lines", none)
               .unionByName(in_fact.select("delivery_day", F.lit("in_fact").alias("outcome"), "lines", "fact_rows"))
               .unionByName(in_fact.select("delivery_day", F.lit("repeated").alias("outcome"), (-F.col("lines")).alias("lines"), none)))
    return changes.groupBy("delivery_day", "outcome").agg(F.sum("lines").alias("lines"), F.sum("fact_rows").alias("fact_rows")).where("lines > 0")
