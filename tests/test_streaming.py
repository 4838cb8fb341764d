"""Streaming jobs: results over a log delivered in several files and two runs (a stop and
a restart from the checkpoint) equal the batch definitions over the whole log."""

from __future__ import annotations

import datetime
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from encore.functions import calendar as cal
from encore.operators import conform
from encore.sources import raw_json
from encore.streaming import log_stream


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    """The sf0.01 log cut into four delivery files in arrival order, two landed first."""
    lines = spark.read.parquet(f"{data_root}/sf0.01/event_lines.parquet")
    files = [r.log_file for r in lines.select("log_file", "file_time").distinct()
             .orderBy("file_time", "log_file").collect()]
    quarter = (len(files) + 3) // 4
    root = tempfile.mkdtemp(prefix="encore-stream-src-")
    staging = os.path.join(root, "all")
    paths = []
    for i in range(4):
        part = lines.where(F.col("log_file").isin(files[i * quarter:(i + 1) * quarter]))
        p = os.path.join(staging, f"part-{i}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return lines, paths, root


def _land(paths, upto, landing):
    """Move delivery files into the landing folder in order, with increasing times."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"delivery-{i}.parquet")
                if not os.path.exists(dst):
                    with open(os.path.join(p, name), "rb") as src, open(dst, "wb") as out:
                        out.write(src.read())
                    t = 1_700_000_000 + i * 3600
                    os.utime(dst, (t, t))


def _run_in_two_parts(spark, delivered, start, read):
    _, paths, root = delivered
    landing = tempfile.mkdtemp(prefix="landing-", dir=root)
    out = tempfile.mkdtemp(prefix="out-", dir=root)
    ckpt = tempfile.mkdtemp(prefix="ckpt-", dir=root)
    _land(paths, 2, landing)
    start(log_stream.line_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    _land(paths, 4, landing)
    time.sleep(0.1)
    start(log_stream.line_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    # A third start after everything is processed must change nothing.
    start(log_stream.line_stream(spark, landing, max_files_per_trigger=1), out, ckpt).awaitTermination()
    return read(spark, out)


def test_stream_load_equals_batch_load(spark, delivered):
    lines = delivered[0]
    got = _run_in_two_parts(spark, delivered, log_stream.start_load, log_stream.loaded_rows)
    want = raw_json.good_events(raw_json.parse_event_lines(lines), with_source=True)
    assert rows_of(got) == rows_of(want, got.columns)


def test_stream_latest_users_equals_batch_rule(spark, delivered):
    lines = delivered[0]
    got = _run_in_two_parts(spark, delivered, log_stream.start_latest_users, log_stream.latest_users)
    want = conform.users_latest_level(raw_json.good_events(raw_json.parse_event_lines(lines)))
    assert rows_of(got) == rows_of(want, got.columns)


def _good_with_time(lines):
    parsed = raw_json.parse_event_lines(lines)
    return parsed.where(~F.col("blank") & F.col("reason").isNull())


def test_stream_dedupe_keeps_first_arrival(spark, delivered):
    lines = delivered[0]
    got = _run_in_two_parts(spark, delivered, log_stream.start_dedupe, log_stream.deduped_events)
    good = _good_with_time(lines).where(F.col("ts").isNotNull())
    ident = ["userId", "sessionId", "itemInSession", "ts"]
    first = (good.groupBy(*ident)
             .agg(F.min_by(F.struct("log_file", "line_no", "page"), F.struct("file_time", "log_file", "line_no")).alias("f"))
             .select("f.log_file", "f.line_no", F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                     F.col("itemInSession").alias("item_in_session"), "ts", "f.page"))
    assert rows_of(got) == rows_of(first, got.columns)


def test_stream_hourly_counts(spark, delivered):
    lines = delivered[0]
    got = _run_in_two_parts(spark, delivered, log_stream.start_hourly_plays, log_stream.hourly_play_counts)
    parsed = raw_json.parse_event_lines(lines.withColumn("_text", F.col("line")), keep=["_text"])
    plays = (parsed.where(~F.col("blank") & F.col("reason").isNull() & (F.col("page") == "NextSong")
                          & F.col("ts").isNotNull())
             .where((cal.ntz_epoch_millis("file_time") - F.col("ts")) <= log_stream.LATENESS_MS))
    # The first copy of a text in arrival order counts; later identical texts do not.
    first = plays.groupBy("_text").agg(F.min_by(F.struct("ts", "userId"), F.struct("file_time", "log_file", "line_no")).alias("f"))
    hour = cal.second_of(F.col("f.ts") - F.pmod(F.col("f.ts"), F.lit(3_600_000)))
    want = (first.groupBy(hour.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("f.userId").alias("listeners")))
    assert rows_of(got) == rows_of(want, got.columns)


DAY = datetime.datetime(2025, 11, 1)
YEAR_AHEAD = DAY + datetime.timedelta(days=365)


def _hourly_counts(spark, tmp_path, deliveries):
    """(year, plays) per hour of made-up plays, given as (time of delivery, event times)."""
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for i, (delivered_at, times) in enumerate(deliveries):
        rows = [(f"f{i}", n, delivered_at, json.dumps({"page": "NextSong", "userId": 1, "ts": int(t.replace(tzinfo=datetime.UTC).timestamp() * 1000)}))
                for n, t in enumerate(times)]
        part = str(tmp_path / f"part{i}")
        spark.createDataFrame(rows, "log_file string, line_no int, file_time timestamp_ntz, line string").coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.rename(os.path.join(part, name), os.path.join(landing, f"{i}.parquet"))
        os.utime(os.path.join(landing, f"{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    out = str(tmp_path / "out")
    log_stream.start_hourly_plays(log_stream.line_stream(spark, landing, max_files_per_trigger=1), out, str(tmp_path / "ckpt")).awaitTermination()
    return sorted((r.window_start.year, r.plays) for r in log_stream.hourly_play_counts(spark, out).collect())


def test_an_event_dated_ahead_makes_no_other_event_late(spark, tmp_path):
    """The clock of the first two deliveries is a year ahead for one play."""
    hours = [DAY + datetime.timedelta(hours=i) for i in range(4)]
    got = _hourly_counts(spark, tmp_path, [(hours[1], [hours[0], YEAR_AHEAD]), (hours[2], [hours[1], YEAR_AHEAD]), (hours[3], [hours[2]])])
    assert got == [(2025, 1), (2025, 1), (2025, 1), (2026, 1)]


def test_an_event_dated_ahead_counts_once_however_late_it_comes_again(spark, tmp_path):
    days = [DAY + datetime.timedelta(days=i) for i in (0, 10, 20, 30)]
    got = _hourly_counts(spark, tmp_path, [(d, [d, YEAR_AHEAD] if i in (0, 3) else [d]) for i, d in enumerate(days)])
    assert got == [(2025, 1)] * 4 + [(2026, 1)]
