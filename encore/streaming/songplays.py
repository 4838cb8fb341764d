"""The play fact kept current while log files and song files arrive in any order.

Both kinds of files form one stream. Stored beside the fact are the plays seen so far and the
catalogue rows seen so far, each once, so a play and its song meet when the later one arrives,
however late. Every micro-batch publishes its additions under its own number. A batch that is
tried again after a stop therefore adds nothing twice. After a number of batches each table is
rewritten as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..plans.jobs import null_safe_anti
from ..session import scratch_path
from ..sources import raw_json
from ..sources.warehouse import Warehouse
from .log_stream import line_stream
from .queries import log_location

FACT, PLAYS, CATALOGUE, QUARANTINE = "live_songplays", "live_plays", "live_catalogue", "live_quarantine"
FACT_SCHEMA = T.StructType([f for f in schemas.SONGPLAYS.schema if f.name != "songplay_id"])
CATALOGUE_SCHEMA = T.StructType([f for f in schemas.STAGING_SONGS.schema if f.name in ("title", "artist_name", "song_id", "artist_id")])
PLAYS_SCHEMA = T.StructType([f for f in FACT_SCHEMA if f.name not in ("song_id", "artist_id")] + [T.StructField(c, T.StringType()) for c in ("song", "artist")])
QUARANTINE_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType()), T.StructField("reason", T.StringType())])
#: Batches that a table gathers before they are rewritten as one.
MOST_BATCHES = 16


def arriving_files(spark: SparkSession, log_folder: str, song_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines and song files as one stream; a song file has no line number."""
    songs = spark.readStream.schema(schemas.SONG_DOCS_SCHEMA)
    if max_files_per_trigger:
        songs = songs.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = songs.parquet(song_folder).select(
        F.col("song_file").alias("log_file"), F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("timestamp_ntz").alias("file_time"), F.col("doc").alias("line"))
    return line_stream(spark, log_folder, max_files_per_trigger).unionByName(docs)


def matched(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fact rows of plays whose song and artist the catalogue has exactly."""
    same = (plays["song"] == catalogue["title"]) & (plays["artist"] == catalogue["artist_name"])
    return plays.join(catalogue, same).select(*FACT_SCHEMA.names)


def add_batch(wh: Warehouse, arrived: DataFrame, tag: str) -> None:
    """Store what a micro-batch adds to plays, catalogue and fact. Finished parts are skipped."""
    lines = raw_json.parse_event_lines(arrived.where("line_no IS NOT NULL"))
    docs = raw_json.parse_song_docs(arrived.where("line_no IS NULL").select(F.col("log_file").alias("song_file"), F.col("line").alias("doc")))
    if not wh.has_batch(QUARANTINE, tag):
        bad = raw_json.event_quarantine(lines).select(F.col("log_file").alias("file"), "line_no", "reason")
        bad_files = raw_json.song_quarantine(docs).select(F.col("song_file").alias("file"), F.lit(None).cast("int").alias("line_no"), "reason")
        wh.append(QUARANTINE, bad.unionByName(bad_files), tag)
    if not wh.has_batch(PLAYS, tag):
        good = raw_json.good_events(lines).where("page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL")
        plays = good.select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
                            "location", F.col("userAgent").alias("user_agent"), "song", "artist").distinct()
        wh.append(PLAYS, null_safe_anti(plays, wh.read(PLAYS, PLAYS_SCHEMA), PLAYS_SCHEMA.names), tag)
    if not wh.has_batch(CATALOGUE, tag):
        usable = raw_json.good_songs(docs).select(*CATALOGUE_SCHEMA.names).dropna().distinct()
        wh.append(CATALOGUE, usable.join(wh.read(CATALOGUE, CATALOGUE_SCHEMA), CATALOGUE_SCHEMA.names, "left_anti"), tag)
    if not wh.has_batch(FACT, tag):
        plays, catalogue = wh.read(PLAYS, PLAYS_SCHEMA), wh.read(CATALOGUE, CATALOGUE_SCHEMA)
        new_plays, new_songs = wh.added(PLAYS, tag, PLAYS_SCHEMA), wh.added(CATALOGUE, tag, CATALOGUE_SCHEMA)
        rows = matched(new_plays, catalogue).unionByName(matched(plays, new_songs)).distinct()
        wh.append(FACT, null_safe_anti(rows, wh.read(FACT, FACT_SCHEMA), FACT_SCHEMA.names), tag)
    for table, schema in ((PLAYS, PLAYS_SCHEMA), (CATALOGUE, CATALOGUE_SCHEMA), (FACT, FACT_SCHEMA), (QUARANTINE, QUARANTINE_SCHEMA)):
        if len(wh.live_batches(table)) > MOST_BATCHES:
            wh.replace(table, wh.read(table, schema), "compact")
            wh.remove_superseded(table)


def start_songplays(arriving: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Process all files that have arrived, then stop; the next start goes on from there."""
    writer = arriving.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(lambda rows, number: add_batch(wh, rows, f"batch-{number}")).start()


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play fact after every log and song file has arrived."""
    wh, checkpoint = Warehouse(spark, scratch_path(spark, "live-fact")), scratch_path(spark, "live-fact-ckpt")
    folders = [log_location(spark, data_dir, name) for name in ("event_lines", "song_docs")]
    start_songplays(arriving_files(spark, *folders), wh, checkpoint).awaitTermination()
    return wh.read(FACT, FACT_SCHEMA)
