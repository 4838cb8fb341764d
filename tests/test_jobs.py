"""The warehouse jobs on small invented inputs: the golden star tables, reruns, resets,
restarts, failing writes, raw JSON folders and session time zones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import star
from encore.plans import builders, jobs
from encore.sources.warehouse import Warehouse

# Invented events and catalogue rows; keys left out load as NULL.
EVENTS = [
    '{"ts":1541289600100,"userId":"1","level":"free","page":"NextSong","song":"Alpha","artist":"Ada","sessionId":10,"itemInSession":0}',
    '{"ts":1541289600100,"userId":"1","level":"free","page":"NextSong","song":"Alpha","artist":"Ada","sessionId":10,"itemInSession":1}',
    '{"ts":1541289600900,"userId":"1","level":"paid","page":"NextSong","song":"Gamma","artist":"Bo","sessionId":10}',
    '{"ts":1546214400000,"userId":2,"level":"free","page":"Home","song":"Alpha","artist":"Ada","sessionId":11}',
    '{"ts":1541376000000,"userId":"","level":"free","page":"NextSong","song":"Alpha","artist":"Ada","sessionId":12}',
    '{"ts":null,"userId":"3","level":"free","page":"NextSong","song":"Alpha","artist":"Ada","sessionId":13}',
    '{"ts":1541462400000,"userId":"2","level":"free","page":"NextSong","song":"alpha","artist":"Ada","sessionId":14}',
    '{"ts":1541462400500,"userId":"2","level":"free","page":"NextSong","song":"Delta","artist":"Cy","sessionId":14}',
    '{"ts":1541548799999,"userId":"2","level":"free","page":"NextSong","song":null,"artist":null,"sessionId":14}',
]
SONGS = [
    '{"song_id":"S1","title":"Alpha","artist_id":"A1","artist_name":"Ada","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"duration":218.5,"year":2001}',
    '{"song_id":"S1","title":"Alpha","artist_id":"A1","artist_name":"Ada","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"duration":218.7,"year":2001}',
    '{"song_id":"S2","title":"Beta","artist_id":"A1","artist_name":"Ada","artist_location":"Bergen","artist_latitude":60.39,"artist_longitude":5.32,"duration":100.49,"year":0}',
    '{"song_id":"S3","title":"Alpha","artist_id":"A2","artist_name":"Bo","duration":60,"year":1999}',
    '{"song_id":"S4","title":"Gamma","artist_id":"A2","artist_name":"Bo","duration":61,"year":1999}',
    '{"song_id":"S5","title":"Gamma","artist_id":"A2","artist_name":"Bo","duration":62,"year":2005}',
    '{"song_id":null,"title":"Delta","artist_id":"A3","artist_name":"Cy","artist_location":"Lima","artist_latitude":-12.5,"artist_longitude":-77.04,"duration":10,"year":2010}',
]

T = dt.datetime
EXPECTED = {
    "songplays": {(1541289600100, 1, "free", "S1", "A1", 10, None, None),
                  (1541289600900, 1, "paid", "S4", "A2", 10, None, None),
                  (1541289600900, 1, "paid", "S5", "A2", 10, None, None)},
    "users": {(1, None, None, None, "free"), (1, None, None, None, "paid"), (2, None, None, None, "free"),
              (3, None, None, None, "free")},
    "songs": {("S1", "Alpha", "A1", 2001, Decimal(219)), ("S2", "Beta", "A1", 0, Decimal(100)),
              ("S3", "Alpha", "A2", 1999, Decimal(60)), ("S4", "Gamma", "A2", 1999, Decimal(61)),
              ("S5", "Gamma", "A2", 2005, Decimal(62))},
    "artists": {("A1", "Ada", "Oslo", Decimal(60), Decimal(11)), ("A1", "Ada", "Bergen", Decimal(60), Decimal(5)),
                ("A2", "Bo", None, None, None), ("A3", "Cy", "Lima", Decimal(-13), Decimal(-77))},
    "time": {(T(2018, 11, 4), 0, 4, 44, "11", 2018, "0"), (T(2018, 11, 5), 0, 5, 45, "11", 2018, "1"),
             (T(2018, 11, 6), 0, 6, 45, "11", 2018, "2"), (T(2018, 11, 6, 23, 59, 59), 23, 6, 45, "11", 2018, "2"),
             (T(2018, 12, 31), 0, 31, 1, "12", 2018, "1")},
}


@pytest.fixture()
def raw(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    lines = spark.createDataFrame(
        [("log/2018/11/a.json", i + 1, T(2018, 11, 7), line) for i, line in enumerate(EVENTS)],
        schemas.EVENT_LINES_SCHEMA)
    docs = spark.createDataFrame([(f"song_data/A/B/{i}.json", d) for i, d in enumerate(SONGS)], schemas.SONG_DOCS_SCHEMA)
    lines.write.parquet(f"{root}/event_lines")
    docs.write.parquet(f"{root}/song_docs")
    return root


def _rows(wh, name, drop_key=False):
    df = wh.read(name)
    if drop_key:
        df = df.drop("songplay_id")
    return [tuple(r) for r in df.collect()]


def test_golden_star_tables(spark, raw):
    wh_path = f"{raw}/warehouse"
    counts = {r.table_name: r.row_count for r in jobs.elt_run(spark, f"{raw}/event_lines", f"{raw}/song_docs", wh_path).collect()}
    wh = Warehouse(spark, wh_path)
    for name, want in EXPECTED.items():
        got = _rows(wh, name, drop_key=(name == "songplays"))
        assert len(got) == len(want) and set(got) == want, name
    assert counts["staging_events_table"] == 9 and counts["staging_songs_table"] == 7
    assert sorted(r.songplay_id for r in wh.read("songplays").collect()) == [0, 1, 2]


def test_rerun_doubles_and_keys_stay_unique(spark, raw):
    wh_path = f"{raw}/warehouse2"
    jobs.elt_run(spark, f"{raw}/event_lines", f"{raw}/song_docs", wh_path)
    jobs.elt_run(spark, f"{raw}/event_lines", f"{raw}/song_docs", wh_path)
    prof = {r.table_name: r for r in jobs.table_profile(Warehouse(spark, wh_path)).collect()}
    for name, want in EXPECTED.items():
        assert prof[name].row_count == 2 * len(want) and prof[name].distinct_rows == len(want)
    assert prof["songplays"].distinct_keys == 6
    ids = sorted(r.songplay_id for r in Warehouse(spark, wh_path).read("songplays").collect())
    assert ids == list(range(6))


def test_restart_after_stop_equals_one_run(spark, raw):
    wh_path = f"{raw}/warehouse3"
    with pytest.raises(jobs.JobStopped):
        jobs.elt_run(spark, f"{raw}/event_lines", f"{raw}/song_docs", wh_path, run_id="r1", stop_after="users")
    counts = {r.table_name: r.row_count for r in
              jobs.elt_run(spark, f"{raw}/event_lines", f"{raw}/song_docs", wh_path, run_id="r1").collect()}
    assert counts["songplays"] == 3 and counts["users"] == 4 and counts["time"] == 5
    assert counts["staging_events_table"] == 9


def test_reset_empties_every_table(spark, raw):
    wh_path = f"{raw}/warehouse4"
    jobs.elt_run(spark, f"{raw}/event_lines", f"{raw}/song_docs", wh_path)
    wh = Warehouse(spark, wh_path)
    jobs.reset(wh)
    assert all(r.row_count == 0 for r in jobs.table_counts(wh).collect())


def test_songs_write_fails_and_leaves_table_unchanged(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="guard-"))
    good = spark.createDataFrame([(1, "A1", None, None, "", "Ada", "S1", "Alpha", Decimal(1), 2000)],
                                 schemas.STAGING_SONGS.schema)
    builders.write_songs(wh, good)
    bad = spark.createDataFrame([(1, None, None, None, "", "Ada", "S9", "Zeta", Decimal(1), 2000)],
                                schemas.STAGING_SONGS.schema)
    with pytest.raises(Exception, match="NOT NULL"):
        builders.write_songs(wh, bad)
    assert [r.song_id for r in wh.read("songs").collect()] == ["S1"]


def test_json_folders_nested(spark, raw):
    root = tempfile.mkdtemp(prefix="jsonraw-")
    os.makedirs(f"{root}/log_data/2018/11")
    with open(f"{root}/log_data/2018/11/2018-11-04-events.json", "w") as f:
        f.write("\n".join(EVENTS) + "\n")
    for i, doc in enumerate(SONGS):
        folder = f"{root}/song_data/A/{chr(66 + i % 2)}/C"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/TR{i}.json", "w") as f:
            f.write(doc)
    counts = {r.table_name: r.row_count for r in jobs.elt_run(
        spark, f"{root}/log_data", f"{root}/song_data", f"{root}/wh", raw_format="json").collect()}
    assert counts["staging_events_table"] == 9 and counts["staging_songs_table"] == 7
    assert counts["songplays"] == 3 and counts["time"] == 5


def test_time_rows_ignore_session_time_zone(spark):
    events = spark.createDataFrame(
        [(ts,) for ts in (1541289600100, 1552212000000, 1552215600000, 1541548799999, -1)], "ts bigint")
    events = events.select(*[F.lit(None).cast(t).alias(n) for n, t in schemas.STAGING_EVENTS.columns if n != "ts"], "ts")
    before = sorted(tuple(r) for r in star.time_rows(events).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(tuple(r) for r in star.time_rows(events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    # -1 ms truncates toward zero, into the epoch's own second.
    assert T(1970, 1, 1) in {r[0] for r in before}


def test_replace_day_twice_keeps_other_days(spark, sf001):
    from datetime import date

    from encore.sources import staged
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dayswap-"))
    prior = staged.prior_songplays(spark, sf001)
    wh.replace("songplays", prior)
    ev, so = staged.staged_events(spark, sf001), staged.staged_songs(spark, sf001)
    day = date(2025, 12, 1)
    on_day = F.to_date(F.timestamp_millis("start_time")) == F.lit(day)
    first = jobs.replace_day_job(wh, ev, so, day)
    others = sorted(tuple(r) for r in prior.where(~on_day).collect())
    assert sorted(tuple(r) for r in first.where(~on_day).collect()) == others
    eight = [c for c in first.columns if c != "songplay_id"]
    once = sorted(tuple(r) for r in first.select(*eight).collect())
    second = jobs.replace_day_job(wh, ev, so, day)
    assert sorted(tuple(r) for r in second.select(*eight).collect()) == once
    assert second.select("songplay_id").distinct().count() == second.count()
    outside = prior.where(~on_day).limit(1)
    with pytest.raises(Exception, match="outside"):
        wh.replace_day("songplays", outside, day)


def test_compaction_keeps_rows_and_lists_old_batches(spark, sf001):
    from datetime import date

    from encore.sources import staged
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="compact-"))
    wh.replace("songplays", staged.prior_songplays(spark, sf001))
    jobs.replace_day_job(wh, staged.staged_events(spark, sf001), staged.staged_songs(spark, sf001), date(2025, 12, 1))
    before = sorted(tuple(r) for r in wh.read("songplays").collect())
    wh.compact("songplays", files=2)
    assert sorted(tuple(r) for r in wh.read("songplays").collect()) == before
    assert len(wh.live_batches("songplays")) == 1 and len(wh.superseded("songplays")) == 2


def test_reset_forgets_what_a_run_stored(spark, sf001):
    rows = jobs.warehouse_reset(spark, sf001).collect()
    assert len(rows) == 7
    assert all(r.rows_after_reset == 0 and r.rows_before == r.rows_after_rerun > 0 for r in rows)


def test_daily_appends_are_compacted_into_one_live_batch(spark, sf001):
    from encore.sources import staged
    rows = sorted(jobs.warehouse_compaction(spark, sf001).collect())
    assert [r.batch for r in rows] == list(range(1, len(rows) + 1))
    assert [r.live for r in rows] == [False] * (len(rows) - 1) + [True]
    assert rows[-1].row_count == staged.prior_songplays(spark, sf001).count()


def test_a_batch_without_its_commit_file_is_not_read(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="commit-"))
    rows = spark.createDataFrame([(1,)], "n int")
    wh.append("numbers", rows)
    rows.write.parquet(f"{wh.table_dir('numbers')}/{'0' * 32}")  # what a job that died before its commit leaves
    assert wh.read("numbers").count() == 1


def test_incremental_load_does_not_repeat_files_when_its_mark_was_not_stored(spark, sf001, monkeypatch):
    from encore.plans import loading
    from encore.sources import staged
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="marks-"))
    append = Warehouse.append

    def stop_at_mark(self, name, *args):
        if name == loading.LOAD_MARKS:
            raise RuntimeError("stopped")
        return append(self, name, *args)

    monkeypatch.setattr(Warehouse, "append", stop_at_mark)
    with pytest.raises(RuntimeError, match="stopped"):
        loading.incremental_event_load(wh, staged.event_lines(spark, sf001))
    monkeypatch.undo()
    loaded = wh.read(schemas.STAGING_EVENTS.name).count()
    assert loaded > 0
    assert loading.incremental_event_load(wh, staged.event_lines(spark, sf001)).count() == 0
    assert wh.read(schemas.STAGING_EVENTS.name).count() == loaded
