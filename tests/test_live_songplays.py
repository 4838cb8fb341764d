"""The live play fact: any order of arrival, stops and retries give the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import star
from encore.sources import raw_json
from encore.sources.warehouse import Warehouse
from encore.streaming import songplays


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """Log and catalogue cut into three files each, and the fact they should give."""
    lines, docs = spark.read.parquet(f"{sf001}/event_lines.parquet"), spark.read.parquet(f"{sf001}/song_docs.parquet")
    root = Path(tempfile.mkdtemp(prefix="encore-live-"))
    for name, df, key in (("log", lines, "log_file"), ("song", docs, "song_file")):
        for i in range(3):
            df.where(F.pmod(F.hash(key), F.lit(3)) == i).coalesce(1).write.parquet(str(root / f"{name}{i}"))
    want = star.songplay_rows(raw_json.load_events(lines)[0], raw_json.load_songs(docs)[0])
    return root, sorted(map(str, want.select(*songplays.FACT_SCHEMA.names).collect()))


def land(root, folder, name):
    os.makedirs(folder / name[:-1], exist_ok=True)
    source = next((root / name).glob("part-*.parquet"))
    shutil.copyfile(source, folder / name[:-1] / f"{name}.parquet")


@pytest.mark.parametrize("order", [["log0 log1 song2", "song0 log2", "song1"], ["song0 log2", "song1 song2 log0", "log1"]])
def test_any_order_of_arrival_gives_the_batch_fact(spark, parts, order, monkeypatch):
    root, want = parts
    monkeypatch.setattr(songplays, "MOST_BATCHES", 2)
    folder = Path(tempfile.mkdtemp(prefix="encore-live-in-"))
    wh, checkpoint = Warehouse(spark, str(folder / "warehouse")), str(folder / "checkpoint")
    for delivery in order:
        for name in delivery.split():
            land(root, folder, name)
        arriving = songplays.arriving_files(spark, str(folder / "log"), str(folder / "song"), max_files_per_trigger=1)
        songplays.start_songplays(arriving, wh, checkpoint).awaitTermination()
        assert len(wh.live_batches(songplays.FACT)) <= 2
    found = wh.read(songplays.FACT, songplays.FACT_SCHEMA)
    assert sorted(map(str, found.collect())) == want and want


def test_a_batch_tried_again_adds_nothing(spark, monkeypatch):
    # Made-up play and song in one batch; the first try stops before the fact is stored.
    rows = [("log", 1, '{"userId":1,"ts":5,"page":"NextSong","song":"A","artist":"B"}'), ("log", 2, "{broken"),
            ("song", None, '{"song_id":"S","artist_id":"R","title":"A","artist_name":"B"}')]
    arrived = spark.createDataFrame(rows, "log_file string, line_no int, line string").withColumn("file_time", F.lit(None).cast("timestamp_ntz"))
    arrived = arrived.select(*schemas.EVENT_LINES_SCHEMA.names)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="encore-live-"))
    with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
        stopped.setattr(songplays, "matched", lambda *_: 1 / 0)
        songplays.add_batch(wh, arrived, "batch-0")
    for _ in range(2):
        songplays.add_batch(wh, arrived, "batch-0")
        assert [(r.start_time, r.user_id, r.song_id) for r in wh.read(songplays.FACT, songplays.FACT_SCHEMA).collect()] == [(5, 1, "S")]
        assert [r.line_no for r in wh.read(songplays.QUARANTINE, songplays.QUARANTINE_SCHEMA).collect()] == [2]
