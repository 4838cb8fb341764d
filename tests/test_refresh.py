"""The nightly refresh on small invented deliveries, and against the full run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from encore import schemas
from encore.plans import builders, jobs, refresh
from encore.sources.warehouse import Warehouse


def event(user, song, ts, page="NextSong"):
    return f'{{"userId":"{user}","level":"free","page":"{page}","song":"{song}","artist":"Ada","ts":{ts},"sessionId":{user}}}'


def song(key, title):
    return f'{{"song_id":"{key}","title":"{title}","artist_id":"A1","artist_name":"Ada","duration":60,"year":2001}}'


def deliveries(spark):
    """Invented files: the first day's play of Beta comes a day before its song."""
    logs = [("log1", 1, event(1, "Alpha", 1000)), ("log1", 2, event(1, "Beta", 2000)), ("log1", 3, "{broken"),
            ("log2", 1, event(1, "Alpha", 1000)), ("log2", 2, event(2, "Alpha", 3000)), ("log2", 3, event(3, "Gamma", 4000, "Home"))]
    songs = [("song1", song("S1", "Alpha")), ("song2", song("S2", "Beta")), ("song3", "[]")]
    lines = spark.createDataFrame([(f, n, dt.datetime(2026, 1, int(f[-1])), x) for f, n, x in logs], schemas.EVENT_LINES_SCHEMA)
    docs = spark.createDataFrame(songs, schemas.SONG_DOCS_SCHEMA)
    return (lines.where("log_file = 'log1'"), docs.where("song_file = 'song1'")), (lines, docs)


def rows(wh, table):
    return sorted(map(str, wh.read(table).collect()))


def assert_complete(wh):
    """Every star table holds what its builder gives over all staging rows, each once."""
    want = Warehouse(wh.spark, tempfile.mkdtemp(prefix="encore-full-"))
    events, songs = wh.read(schemas.STAGING_EVENTS.name), wh.read(schemas.STAGING_SONGS.name)
    for table, staging in (("users", events), ("time", events), ("songs", songs), ("artists", songs)):
        getattr(builders, f"write_{table}")(want, staging)
        assert rows(wh, table) == rows(want, table)
    builders.write_songplays(want, events, songs)
    plays = lambda w: sorted(str(tuple(r)[1:]) for r in w.read("songplays").collect())
    assert plays(wh) == plays(want)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="encore-refresh-"))


def test_a_song_delivered_after_its_play_completes_the_play(spark, wh):
    first, second = deliveries(spark)
    refresh.refresh(wh, *first)
    assert_complete(wh)
    before = {r.songplay_id: tuple(r) for r in wh.read("songplays").collect()}
    assert [r[4] for r in before.values()] == ["S1"]
    refresh.refresh(wh, *second)
    assert_complete(wh)
    after = {r.songplay_id: tuple(r) for r in wh.read("songplays").collect()}
    assert len(after) == 3 and sorted(after) == [0, 1, 2] and before.items() <= after.items()
    assert wh.count("event_quarantine") == 1 and wh.count("song_quarantine") == 1
    tags = {t: wh.finished_tags(t) for t in jobs.STEP_TABLE.values()}
    refresh.refresh(wh, *second)
    assert {t: wh.finished_tags(t) for t in tags} == tags


@pytest.mark.parametrize("step", ["load_events", "load_songs", "songplays", "artists"])
def test_a_stopped_run_is_finished_by_the_next(spark, wh, step):
    first, second = deliveries(spark)
    refresh.refresh(wh, *first)
    with pytest.raises(jobs.JobStopped):
        refresh.refresh(wh, *second, stop_after=step)
    for table in jobs.STEP_TABLE.values():  # compaction in between doesn't make it forget what it did
        wh.compact(table)
        wh.remove_superseded(table)
    refresh.refresh(wh, *second)
    assert wh.count(schemas.STAGING_EVENTS.name) == 5 and wh.count(schemas.STAGING_SONGS.name) == 2
    assert_complete(wh)


def test_two_deliveries_end_like_one_full_run(spark, sf001):
    full = {r.table_name: r.row_count for r in jobs.elt_run_query(spark, sf001).collect()}
    found = refresh.incremental_elt_run(spark, sf001).collect()
    assert {r.table_name: r.rows_final for r in found} == full
    assert all(0 < r.rows_first < r.rows_final for r in found)
