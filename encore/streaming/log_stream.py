"""Structured Streaming jobs over the arriving raw event log.

The source is a file stream of raw log lines (log_file, line_no, file_time, line);
files are taken in modification-time order, so earlier micro-batches hold earlier
deliveries. Every job keeps its progress in a checkpoint folder and writes each
micro-batch into its own ``batch=<id>`` folder, overwriting it if the batch is retried
after a restart, so the output is exactly-once. Readers merge the batch folders.

State that must outlive a micro-batch lives in Spark's state store and is bounded by an
event-time watermark where the job allows it: lines whose file landed more than the
allowed lateness after the event are ignored, so nothing older than the watermark can
still change a result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from .. import schemas
from ..functions import calendar as cal
from ..sources import raw_json

LATENESS_MS = 259_200_000          # 72 hours
SESSION_GAP_MS = 1_800_000         # 30 minutes


def line_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw log lines from Parquet files of (log_file, line_no, file_time, line)
    landing under ``location`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.EVENT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def _good(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("blank") & F.col("reason").isNull())


def _event_time(ts_col: str = "ts"):
    """The time that moves the watermark: an event dated after its file landed counts with
    the file's time, so one wrong clock never makes later lines late."""
    return F.timestamp_millis(F.least(F.col(ts_col), cal.ntz_epoch_millis("file_time")))


def _not_too_late(lateness_ms: int = LATENESS_MS):
    return (cal.ntz_epoch_millis("file_time") - F.col("ts")) <= lateness_ms


def _batch_writer(out_dir: str, build):
    """foreachBatch function writing ``build(batch_df, batch_id)`` to out_dir/batch=<id>."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        result = build(batch_df, batch_id)
        result.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All published micro-batch outputs of a job, with their batch id."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if not _exists(spark, out_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", out_dir).parquet(out_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _start(stream: DataFrame, checkpoint: str, fn, name: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.queryName(f"{name}_{os.path.basename(checkpoint.rstrip('/'))}")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# -- continuous load --------------------------------------------------------------------

LOADED_SCHEMA = T.StructType([T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
                             + schemas.STAGING_EVENTS.schema.fields)


def start_load(lines: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Load arriving lines into staging (out_dir/staging) and quarantine (out_dir/quarantine)."""
    parsed = raw_json.parse_event_lines(lines)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            raw_json.good_events(batch_df, with_source=True).write.mode("overwrite").parquet(
                f"{out_dir}/staging/batch={batch_id}")
            raw_json.event_quarantine(batch_df).write.mode("overwrite").parquet(
                f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            batch_df.unpersist()

    return _start(parsed, checkpoint, write, "load", **kw)


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/staging", LOADED_SCHEMA).drop("batch")


# -- de-duplicated events ----------------------------------------------------------------

DEDUPED_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("user_id", T.IntegerType()), T.StructField("session_id", T.IntegerType()),
    T.StructField("item_in_session", T.IntegerType()), T.StructField("ts", T.LongType()),
    T.StructField("page", T.StringType())])
_IDENTITY = ["user_id", "session_id", "item_in_session", "ts"]


def start_dedupe(lines: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Emit each event identity (user, session, item, ts) once, from its first line in
    arrival order (file_time, log_file, line_no). Earlier batches arrived earlier; inside a
    batch the arrival order decides; identities already emitted are skipped.

    Emitted rows are stored by batch and UTC event day, so each batch compares its
    events only with the earlier output of the days it touches."""
    spark = lines.sparkSession
    parsed = raw_json.parse_event_lines(lines)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        good = _good(batch_df).where(F.col("ts").isNotNull()).select(
            "log_file", "line_no", "file_time", F.col("userId").alias("user_id"),
            F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts", "page")
        first = (good.groupBy(*_IDENTITY)
                 .agg(F.min_by(F.struct("log_file", "line_no", "page"),
                               F.struct("file_time", "log_file", "line_no")).alias("f"))
                 .select("f.log_file", "f.line_no", *_IDENTITY, "f.page")
                 .withColumn("day", cal.utc_date("ts"))).persist()
        try:
            # The days of one micro-batch: a handful of values.
            days = [r.day for r in first.select("day").distinct().collect()]
            earlier = (read_batches(spark, out_dir, DEDUPED_DAY_SCHEMA)
                       .where((F.col("batch") < batch_id) & F.col("day").isin(days)))
            cond = [first[c].eqNullSafe(earlier[c]) for c in _IDENTITY + ["day"]]
            new = first.join(earlier, reduce(lambda a, b: a & b, cond), "left_anti")
            (new.select(*[f.name for f in DEDUPED_DAY_SCHEMA.fields]).write.mode("overwrite")
             .partitionBy("day").parquet(f"{out_dir}/batch={batch_id}"))
        finally:
            first.unpersist()

    return _start(parsed, checkpoint, write, "dedupe", **kw)


DEDUPED_DAY_SCHEMA = T.StructType(DEDUPED_SCHEMA.fields + [T.StructField("day", T.DateType())])


def deduped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, DEDUPED_DAY_SCHEMA).drop("batch", "day")


# -- hourly play counts ------------------------------------------------------------------

PLAY_PARTIALS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("plays", T.LongType())])
DATED_AHEAD_SCHEMA = T.StructType([T.StructField("_text", T.StringType()), T.StructField("ts", T.LongType())])


def start_hourly_plays(lines: DataFrame, out_dir: str, checkpoint: str,
                       lateness_ms: int = LATENESS_MS, **kw) -> StreamingQuery:
    """Per event hour: counted plays and the distinct listeners among them.

    Lines re-delivered verbatim are dropped by a watermarked de-duplication on the line
    text (its state expires with the watermark), lines over ``lateness_ms`` late are
    ignored. Each batch writes its plays per hour and listener; the reader adds them up.

    A line dated after its file landed can come again long after that state has expired and
    still not be late. The digests of such lines are stored beside ``out_dir``, and a batch
    leaves out what they hold; it only reads those that its own events can equal."""
    spark, ahead_dir = lines.sparkSession, f"{out_dir.rstrip('/')}-dated-ahead"
    parsed = _parse_keeping_text(lines)
    plays = (_good(parsed).where((F.col("page") == "NextSong") & F.col("ts").isNotNull()
                                 & _not_too_late(lateness_ms))
             .select("_text", "ts", "userId", _event_time().alias("event_time"),
                     (F.col("ts") > cal.ntz_epoch_millis("file_time")).alias("ahead"))
             # State keeps a 256-bit digest of each line, not the line itself.
             .withWatermark("event_time", f"{lateness_ms} milliseconds")
             .dropDuplicatesWithinWatermark(["_text"]))

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            earliest = batch_df.agg(F.coalesce(F.min("ts"), F.lit(0))).first()[0]
            known = read_batches(spark, ahead_dir, DATED_AHEAD_SCHEMA).where((F.col("batch") < batch_id) & (F.col("ts") >= earliest))
            batch_df.where("ahead").select("_text", "ts").write.mode("overwrite").parquet(f"{ahead_dir}/batch={batch_id}")
            hour = cal.second_of(F.col("ts") - F.pmod(F.col("ts"), F.lit(3_600_000)))
            (batch_df.join(known.select("_text"), "_text", "left_anti")
             .groupBy(hour.alias("window_start"), F.col("userId").alias("user_id")).agg(F.count(F.lit(1)).alias("plays"))
             .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))
        finally:
            batch_df.unpersist()

    return _start(plays, checkpoint, write, "hourly", **kw)


def hourly_play_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, out_dir, PLAY_PARTIALS_SCHEMA)
    per_user = parts.groupBy("window_start", "user_id").agg(F.sum("plays").alias("plays"))
    return per_user.groupBy("window_start").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))


def _parse_keeping_text(lines: DataFrame) -> DataFrame:
    """Parsed lines with a SHA-256 digest of the raw text in ``_text``."""
    return raw_json.parse_event_lines(lines.withColumn("_text", F.sha2(F.col("line"), 256)), keep=["_text"])


# -- latest user state -------------------------------------------------------------------

USER_STATE_SCHEMA = schemas.USERS.schema


def start_latest_users(lines: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep one row per user: the attributes of the greatest (ts, itemInSession, level,
    firstName, lastName, gender), NULL lowest, whatever order lines arrive in. A streaming
    max_by aggregation holds one row per user in the state store; each batch writes the
    users it changed, and the reader keeps each user's newest write."""
    parsed = raw_json.parse_event_lines(lines)
    order = F.struct(*[x for c in ("ts", "itemInSession", "level", "firstName", "lastName", "gender")
                       for x in (F.col(c).isNotNull(), F.col(c))])
    latest = (_good(parsed).where(F.col("userId").isNotNull())
              .groupBy("userId")
              .agg(F.max_by(F.struct("firstName", "lastName", "gender", "level"), order).alias("p")))

    def build(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.select(F.col("userId").alias("user_id"), F.col("p.firstName").alias("first_name"),
                               F.col("p.lastName").alias("last_name"), F.col("p.gender").alias("gender"),
                               F.col("p.level").alias("level"))

    return _start(latest, checkpoint, _batch_writer(out_dir, build), "users", output_mode="update", **kw)


def latest_users(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir, USER_STATE_SCHEMA)
    w = Window.partitionBy("user_id").orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


# -- session windows ---------------------------------------------------------------------

SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("start_ts", T.LongType()),
    T.StructField("end_ts", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField("live", T.BooleanType())])
_SESSION_STATE = T.StructType([T.StructField("times", T.ArrayType(T.LongType()))])


def _session_update(gap_ms: int, columns: list[str]):
    """Per-user state: the distinct times of the user's still-open sessions. Each batch
    re-cuts the user's open sessions, emits every session that appeared, changed or
    vanished (merged, emitted with live = false), and drops from state the sessions that
    the watermark has closed.

    Everything the function needs is defined inside it, so it travels to the Python
    workers by value."""
    def sessions_of(times):
        out = []
        for t in times:
            if out and t - out[-1][1] <= gap_ms:
                s, _, n = out[-1]
                out[-1] = (s, t, n + 1)
            else:
                out.append((t, t, 1))
        return out

    def update(key, pdfs, state):
        import pandas as pd
        user_id = int(key[0])
        old_times = sorted(state.get[0]) if state.exists else []
        times = set(old_times)
        if not state.hasTimedOut:
            for pdf in pdfs:
                times.update(int(t) for t in pdf["ts"])
        times = sorted(times)
        before = {s: (e, n) for s, e, n in sessions_of(old_times)}
        after = sessions_of(times)
        rows = [(user_id, s, e, n, True) for s, e, n in after if before.get(s) != (e, n)]
        after_starts = {s for s, _, _ in after}
        rows += [(user_id, s, e, n, False) for s, (e, n) in before.items() if s not in after_starts]
        watermark = state.getCurrentWatermarkMs()
        open_sessions = [(s, e) for s, e, _ in after if e + gap_ms >= watermark]
        open_times = [t for t in times if any(s <= t <= e for s, e in open_sessions)]
        if state.hasTimedOut or not open_times:
            state.remove()
        else:
            state.update((open_times,))
            state.setTimeoutTimestamp(max(open_times) + gap_ms + 1)
        yield pd.DataFrame(rows, columns=columns)
    return update


def start_sessions(lines: DataFrame, out_dir: str, checkpoint: str, gap_ms: int = SESSION_GAP_MS,
                   lateness_ms: int = LATENESS_MS, **kw) -> StreamingQuery:
    """Maintain each user's sessions (a new one after more than ``gap_ms`` of silence)
    from the distinct (user, ts) of lines at most ``lateness_ms`` late."""
    parsed = raw_json.parse_event_lines(lines)
    points = (_good(parsed).where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & _not_too_late(lateness_ms))
              .select("userId", "ts", _event_time().alias("event_time"))
              .withWatermark("event_time", f"{lateness_ms} milliseconds"))
    sessions = points.groupBy("userId").applyInPandasWithState(
        _session_update(gap_ms, [f.name for f in SESSION_SCHEMA.fields]), SESSION_SCHEMA, _SESSION_STATE,
        "update", GroupStateTimeout.EventTimeTimeout)
    return _start(sessions, checkpoint, _batch_writer(out_dir, lambda df, _: df), "sessions",
                  output_mode="update", **kw)


def session_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current sessions: each (user, start)'s newest version, if still live."""
    rows = read_batches(spark, out_dir, SESSION_SCHEMA)
    w = Window.partitionBy("user_id", "start_ts").orderBy(F.col("batch").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1 AND live")
            .select("user_id", "start_ts", "end_ts", "events"))
