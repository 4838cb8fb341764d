"""Loading jobs: raw JSON event logs and song files into typed staging tables.

Each load parses its input once, appends the good rows to the staging table and the
bad ones to a quarantine table, both as atomically published batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import calendar as cal
from ..operators.balance import log_balance
from ..operators.fields import field_profile
from ..operators.quality import late_lines
from ..session import scratch_path
from ..sources import raw_json, staged
from ..sources.warehouse import Warehouse

EVENT_QUARANTINE = "event_quarantine"
SONG_QUARANTINE = "song_quarantine"
LOAD_MARKS = "load_marks"
LOAD_MARKS_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                                  T.StructField("high_water", T.TimestampNTZType())])

# The path list that swaps the first- and last-name columns, used to show that the path
# list, not the key names, decides which column a value lands in.
SWAPPED_NAME_PATHS = [
    "$.artist", "$.auth", "$.lastName", "$.gender", "$.itemInSession", "$.firstName", "$.length",
    "$.level", "$.location", "$.method", "$.page", "$.registration", "$.sessionId", "$.song",
    "$.status", "$.ts", "$.userAgent", "$.userId",
]


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the input has fewer splits than cores (a few
    large files); parsing is CPU-bound, so this pays for its shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def load_event_log(wh: Warehouse, lines: DataFrame, paths: Sequence[str] | None = None,
                   tag: str | None = None) -> DataFrame:
    """Parse log lines, publish good rows to staging and bad ones to quarantine.

    The parsed lines are written once to a scratch table so the two outputs do not
    parse the log twice. Returns the parsed lines (read back from the scratch table)."""
    parsed = raw_json.parse_event_lines(spread(lines), paths)
    scratch = scratch_path(wh.spark, "parsed-events")
    parsed.write.parquet(scratch)
    parsed = wh.spark.read.parquet(scratch)
    # Staging is published last: its tagged batch marks the step as done.
    if tag is None or not wh.has_batch(EVENT_QUARANTINE, tag):
        wh.append(EVENT_QUARANTINE, raw_json.event_quarantine(parsed), tag)
    wh.append(schemas.STAGING_EVENTS.name, raw_json.good_events(parsed), tag)
    return parsed


def load_song_files(wh: Warehouse, docs: DataFrame, tag: str | None = None) -> DataFrame:
    """Parse song files, publish good rows to staging and bad files to quarantine."""
    parsed = raw_json.parse_song_docs(spread(docs))
    scratch = scratch_path(wh.spark, "parsed-songs")
    parsed.write.parquet(scratch)
    parsed = wh.spark.read.parquet(scratch)
    if tag is None or not wh.has_batch(SONG_QUARANTINE, tag):
        wh.append(SONG_QUARANTINE, raw_json.song_quarantine(parsed), tag)
    wh.append(schemas.STAGING_SONGS.name, raw_json.good_songs(parsed), tag)
    return parsed


_MARK = "%Y%m%dT%H%M%S.%f"


def read_high_water(wh: Warehouse, source: str) -> datetime | None:
    marks = wh.read(LOAD_MARKS, LOAD_MARKS_SCHEMA).where(F.col("source") == source)
    stored = marks.agg(F.max("high_water")).first()[0]
    # A run that stopped before it stored its mark has left it in the tag of its batch.
    prefix = f"{source}.to-"
    tagged = [datetime.strptime(tag.removeprefix(prefix), _MARK) for tag in wh.finished_tags(schemas.STAGING_EVENTS.name) if tag.startswith(prefix)]
    return max([*tagged, *([stored] if stored else [])], default=None)


def incremental_event_load(wh: Warehouse, lines: DataFrame, source: str = "event_log",
                           initial_mark: datetime | None = None) -> DataFrame:
    """Load only files that landed after the stored high-water mark.

    The staging batch is tagged with the new mark, so it counts as loaded from the moment it
    is published, also if the run stops before the mark is stored. Returns the loaded rows with log_file and
    line_no (read back from the scratch table of this run)."""
    mark = read_high_water(wh, source) or initial_mark
    todo = lines if mark is None else lines.where(F.col("file_time") > cal.ntz_literal(mark))
    newest = todo.agg(F.max("file_time")).first()[0]
    if newest is None:
        return raw_json.good_events(raw_json.parse_event_lines(todo), with_source=True)
    parsed = load_event_log(wh, todo.where(F.col("file_time") <= cal.ntz_literal(newest)), tag=f"{source}.to-{newest.strftime(_MARK)}")
    mark_row = wh.spark.range(1).select(F.lit(source).alias("source"), cal.ntz_literal(newest).alias("high_water"))
    wh.append(LOAD_MARKS, mark_row)
    return raw_json.good_events(parsed, with_source=True)


# -- named queries ----------------------------------------------------------------------

def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging rows of every good log line, as appended to staging."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_event_log(wh, staged.event_lines(spark, data_dir))
    return wh.read(schemas.STAGING_EVENTS.name)


def load_song_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging rows of every good song file, as appended to staging."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_song_files(wh, staged.song_docs(spark, data_dir))
    return wh.read(schemas.STAGING_SONGS.name)


def load_events_by_path_list(spark: SparkSession, data_dir: str,
                             paths: Sequence[str] = tuple(SWAPPED_NAME_PATHS)) -> DataFrame:
    """The log loaded through an explicit path list (here with the name columns swapped)."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_event_log(wh, staged.event_lines(spark, data_dir), paths=list(paths))
    return wh.read(schemas.STAGING_EVENTS.name)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank log line that cannot be loaded, with its first reason."""
    return raw_json.event_quarantine(raw_json.parse_event_lines(spread(staged.event_lines(spark, data_dir))))


def log_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, blank and bad lines, event time range of good lines, arrival."""
    parsed = raw_json.parse_event_lines(spread(staged.event_lines(spark, data_dir)))
    good = ~F.col("blank") & F.col("reason").isNull()
    return parsed.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("blank").alias("blank_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        F.min(F.when(good, F.col("ts"))).alias("min_ts"), F.max(F.when(good, F.col("ts"))).alias("max_ts"),
        F.max("file_time").alias("file_time"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded lines that arrived more than two hours after their event time."""
    parsed = raw_json.parse_event_lines(spread(staged.event_lines(spark, data_dir)))
    return late_lines(parsed.where(~F.col("blank") & F.col("reason").isNull()))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined log lines per delivery day and reason, with the files affected, to
    alert when a feed starts sending broken lines."""
    parsed = raw_json.parse_event_lines(spread(staged.event_lines(spark, data_dir)))
    return (parsed.where(F.col("reason").isNotNull())
            .groupBy(F.to_date("file_time").alias("delivery_day"), "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("log_file").alias("files")))


def incremental_log_load(spark: SparkSession, data_dir: str,
                         high_water: datetime = datetime(2025, 12, 16)) -> DataFrame:
    """Rows of the files that landed after the high-water mark, with file and line."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return incremental_event_load(wh, staged.event_lines(spark, data_dir), initial_mark=high_water)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the raw log by type and time, to notice new, missing or retyped ones."""
    return field_profile(staged.event_lines(spark, data_dir), schemas.STAGING_EVENTS.names)


def log_to_fact_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line accounted for on its way into the play fact, per delivery day."""
    path = scratch_path(spark, "numbered-lines")
    lines = spread(staged.event_lines(spark, data_dir)).withColumn("line_id", F.monotonically_increasing_id())
    raw_json.parse_event_lines(lines, keep=["line_id"]).write.parquet(path)
    songs, _ = raw_json.load_songs(staged.song_docs(spark, data_dir))
    return log_balance(spark.read.parquet(path), songs)
