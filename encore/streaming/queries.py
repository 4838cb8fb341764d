"""Named streaming queries: each runs its stream over the stored raw log until every
file present has been processed (an ``availableNow`` trigger), then returns the job's
current result. Running one again with the same checkpoint processes nothing twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from . import log_stream


def log_location(spark: SparkSession, data_dir: str, name: str = "event_lines") -> str:
    """Where the raw lines land: the table's folder, or a glob matching its one file
    (a file stream watches folders)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else f"{data_dir.rstrip('/')}/{name}[.]parquet"


def _run(spark, data_dir, start, read, label):
    out, ckpt = scratch_path(spark, f"{label}-out"), scratch_path(spark, f"{label}-ckpt")
    for _ in range(2):
        # The second start resumes from the checkpoint and finds nothing new to do.
        q = start(log_stream.line_stream(spark, log_location(spark, data_dir)), out, ckpt)
        q.awaitTermination()
    return read(spark, out)


def stream_load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving log lines loaded into staging, exactly once, with file and line."""
    return _run(spark, data_dir, log_stream.start_load, log_stream.loaded_rows, "stream-load")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged event once, from its first line in arrival order."""
    return _run(spark, data_dir, log_stream.start_dedupe, log_stream.deduped_events, "stream-dedupe")


def stream_hourly_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per event hour, without re-deliveries or very late lines."""
    return _run(spark, data_dir, log_stream.start_hourly_plays, log_stream.hourly_play_counts, "stream-hourly")


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions per user with a 30-minute silence gap."""
    return _run(spark, data_dir, log_stream.start_sessions, log_stream.session_windows, "stream-sessions")


def stream_latest_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the attributes of their latest event."""
    return _run(spark, data_dir, log_stream.start_latest_users, log_stream.latest_users, "stream-users")
