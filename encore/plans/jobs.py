"""The warehouse jobs: reset, the whole ELT run (rerunnable and resumable), and the
incremental maintenance jobs of the star tables.

Steps of one run are tagged ``<run id>.<step>``; a step whose tagged batch is already
published is skipped, so a run restarted with the same id resumes at the first
unfinished step and never doubles a table. Loads and builds only append, so a run with
a new run id and no reset adds its rows a second time.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar as cal
from ..operators import conform, star
from ..operators.keys import sequential_ids
from ..operators.scalars import with_scalars
from ..session import scratch_path
from ..sources import raw_json, staged
from ..sources.warehouse import Warehouse
from . import builders, loading

STEPS = ("load_events", "load_songs", "songplays", "users", "songs", "artists", "time")
STEP_TABLE = {
    "load_events": schemas.STAGING_EVENTS.name, "load_songs": schemas.STAGING_SONGS.name,
    "songplays": "songplays", "users": "users", "songs": "songs", "artists": "artists", "time": "time",
}


class JobStopped(RuntimeError):
    """Raised when a run is told to stop after a given step."""


def reset(wh: Warehouse) -> None:
    """Empty all seven tables, both quarantine tables and the load marks, and delete what this
    process had stored in them."""
    wh.reset()
    wh.replace(loading.LOAD_MARKS, wh.spark.createDataFrame([], loading.LOAD_MARKS_SCHEMA), tag="reset")
    for q in (loading.EVENT_QUARANTINE, loading.SONG_QUARANTINE):
        wh.replace(q, wh.spark.createDataFrame([], schemas.EVENT_QUARANTINE_SCHEMA
                                               if q == loading.EVENT_QUARANTINE else schemas.SONG_QUARANTINE_SCHEMA),
                   tag="reset")
    for name in (*[t.name for t in schemas.ALL_TABLES], loading.EVENT_QUARANTINE, loading.SONG_QUARANTINE, loading.LOAD_MARKS):
        wh.remove_superseded(name)


def _read_lines(spark: SparkSession, location: str, raw_format: str) -> DataFrame:
    if raw_format == "json":
        return raw_json.read_log_files(spark, location)
    return spark.read.schema(schemas.EVENT_LINES_SCHEMA).parquet(location)


def _read_docs(spark: SparkSession, location: str, raw_format: str) -> DataFrame:
    if raw_format == "json":
        return raw_json.read_song_files(spark, location)
    return spark.read.schema(schemas.SONG_DOCS_SCHEMA).parquet(location)


def table_counts(wh: Warehouse) -> DataFrame:
    """One row per table of the star schema and staging area with its row count."""
    parts = [wh.read(t.name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t.name).alias("table_name"), "row_count") for t in schemas.ALL_TABLES]
    return reduce(DataFrame.unionByName, parts)


def elt_run(spark: SparkSession, events_location: str, songs_location: str, warehouse: str,
            run_id: str | None = None, raw_format: str = "table", stop_after: str | None = None) -> DataFrame:
    """Load the raw event log and song files into staging, then build the fact and the
    four dimensions from the staging tables just loaded. Returns the table sizes.

    ``raw_format`` is ``json`` for folders of JSON files or ``table`` for stored tables of
    raw lines and files. Reusing ``run_id`` resumes a stopped run; ``stop_after`` ends the
    run after the named step (the resume path is the same as after a crash)."""
    wh = Warehouse(spark, warehouse)
    run_id = run_id or uuid.uuid4().hex[:12]
    for step in STEPS:
        tag = f"{run_id}.{step}"
        if not wh.has_batch(STEP_TABLE[step], tag):
            _run_step(spark, wh, step, tag, events_location, songs_location, raw_format)
        if step == stop_after:
            raise JobStopped(f"run {run_id} stopped after {step}")
    return table_counts(wh)


def _run_step(spark, wh, step, tag, events_location, songs_location, raw_format):
    if step == "load_events":
        loading.load_event_log(wh, _read_lines(spark, events_location, raw_format), tag=tag)
        return
    if step == "load_songs":
        loading.load_song_files(wh, _read_docs(spark, songs_location, raw_format), tag=tag)
        return
    events = wh.read(schemas.STAGING_EVENTS.name)
    songs = wh.read(schemas.STAGING_SONGS.name)
    if step == "songplays":
        builders.write_songplays(wh, events, songs, tag)
    elif step == "users":
        builders.write_users(wh, events, tag)
    elif step == "songs":
        builders.write_songs(wh, songs, tag)
    elif step == "artists":
        builders.write_artists(wh, songs, tag)
    elif step == "time":
        builders.write_time(wh, events, tag)


def table_profile(wh: Warehouse) -> DataFrame:
    """Rows, distinct rows (ignoring songplay_id) and distinct first-column values per table."""
    parts = []
    for t in schemas.ALL_TABLES:
        df = wh.read(t.name)
        cols = [c for c in t.names if c != "songplay_id"]
        rows = df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct(F.col(t.names[0])).alias("distinct_keys"))
        distinct_rows = df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(with_scalars(rows, distinct_rows).select(
            F.lit(t.name).alias("table_name"), "row_count", "distinct_rows", "distinct_keys"))
    return reduce(DataFrame.unionByName, parts)


# -- named queries over the stored raw tables -------------------------------------------

def elt_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from the raw log and song tables into a fresh warehouse."""
    return elt_run(spark, staged.table_path(data_dir, "event_lines"), staged.table_path(data_dir, "song_docs"),
                   scratch_path(spark, "warehouse"))


def rerun_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs without a reset: every table doubles, play keys stay unique."""
    wh = scratch_path(spark, "warehouse")
    ev, so = staged.table_path(data_dir, "event_lines"), staged.table_path(data_dir, "song_docs")
    elt_run(spark, ev, so, wh)
    elt_run(spark, ev, so, wh)
    return table_profile(Warehouse(spark, wh))


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after the users table, then resumed with the same run id."""
    wh = scratch_path(spark, "warehouse")
    ev, so = staged.table_path(data_dir, "event_lines"), staged.table_path(data_dir, "song_docs")
    run_id = uuid.uuid4().hex[:12]
    try:
        elt_run(spark, ev, so, wh, run_id=run_id, stop_after="users")
    except JobStopped:
        pass
    return elt_run(spark, ev, so, wh, run_id=run_id)


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table after a run, after a reset and after the same run again."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    ev, so = staged.table_path(data_dir, "event_lines"), staged.table_path(data_dir, "song_docs")
    sizes = lambda: {r.table_name: r.row_count for r in table_counts(wh).collect()}
    elt_run(spark, ev, so, wh.root)
    before = sizes()
    reset(wh)
    empty = sizes()
    elt_run(spark, ev, so, wh.root)
    after = sizes()
    return spark.createDataFrame([(t, before[t], empty[t], after[t]) for t in before],
                                 "table_name string, rows_before bigint, rows_after_reset bigint, rows_after_rerun bigint")


def warehouse_compaction(spark: SparkSession, data_dir: str, cutover: date = date(2025, 12, 1)) -> DataFrame:
    """The batches of a play fact that was appended to day by day and compacted twice: before
    the cutover day and at the end. Superseded batches are removed once they are reported."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    plays = staged.prior_songplays(spark, data_dir)
    days = sorted(r.day for r in plays.select(cal.utc_date("start_time").alias("day")).distinct().dropna().collect())
    for part in ([d for d in days if d < cutover], [d for d in days if d >= cutover]):
        for day in part:
            wh.append("songplays", plays.where(cal.on_utc_day("start_time", day)))
        wh.compact("songplays")
    report = scratch_path(spark, "batches")
    wh.batch_report("songplays", "start_time").write.parquet(report)
    wh.remove_superseded("songplays")
    return spark.read.parquet(report)


def bucketed_staging_build(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Store both staging tables bucketed by their join keys, then build the fact from
    them; the join then reads each bucket pair without shuffling staging rows."""
    return builders.numbered_songplays(bucketed_play_rows(spark, data_dir, buckets), 0)


def bucketed_play_rows(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The fact's rows (without keys) built from staging tables stored in ``buckets``
    buckets on (artist, song) and (artist_name, title), one file each. By default there are as
    many as the session has shuffle partitions, which follow the data's size. Rows without
    both keys match nothing and are stored in plain tables beside them."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = scratch_path(spark, "bucketed")
    suffix = uuid.uuid4().hex[:8]
    ev_name, so_name = f"staging_events_b{suffix}", f"staging_songs_b{suffix}"
    for rows, name, keys in ((staged.staged_events(spark, data_dir), ev_name, ["artist", "song"]),
                             (staged.staged_songs(spark, data_dir), so_name, ["artist_name", "title"])):
        keyed = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
        (rows.where(keyed).repartition(buckets, *keys).write.bucketBy(buckets, *keys)
         .option("path", f"{root}/{name}").saveAsTable(name))
        rows.where(~keyed).write.parquet(f"{root}/{name}_without_keys")
    return star.songplay_rows(spark.table(ev_name), spark.table(so_name))


def null_safe_anti(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    """Rows of ``left`` that no row of ``right`` equals in ``cols``, NULLs being equal."""
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
    return left.join(right, cond, "left_anti")


def new_songplays(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate plays the stored fact does not hold (all eight columns, NULLs equal),
    numbered on from the stored maximum in the order of the eight columns."""
    cols = schemas.PLAY_COLUMNS
    new = null_safe_anti(candidates.select(*cols), stored.select(*cols), cols)
    start = stored.agg(F.coalesce(F.max("songplay_id"), F.lit(-1)) + 1).first()[0]
    return star.conform(sequential_ids(new, cols, "songplay_id", start), schemas.SONGPLAYS)


def append_new_songplays_job(wh: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Append to the stored fact only the plays it does not hold yet; returns them."""
    new = new_songplays(wh.read("songplays"), star.songplay_rows(events, songs))
    path = wh.append("songplays", new)
    return wh.spark.read.schema(schemas.SONGPLAYS.schema).parquet(path)


def append_new_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """New plays added to a stored fact that holds the prior run's rows."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.replace("songplays", staged.prior_songplays(spark, data_dir))
    return append_new_songplays_job(wh, staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))


def rebuilt_day(stored: DataFrame, candidates: DataFrame, day: date) -> DataFrame:
    """One UTC day of plays rebuilt from candidates, numbered on from the largest stored
    key (whether that row is kept or replaced)."""
    on_day = cal.on_utc_day("start_time", day)
    start = stored.agg(F.coalesce(F.max("songplay_id"), F.lit(-1)) + 1).first()[0]
    fresh = sequential_ids(candidates.where(on_day), schemas.PLAY_COLUMNS, "songplay_id", start)
    return star.conform(fresh, schemas.SONGPLAYS)


def replace_day_job(wh: Warehouse, events: DataFrame, songs: DataFrame, day: date) -> DataFrame:
    """Rebuild one day of the stored fact from the staged events and swap it in
    atomically; every other day keeps its rows and keys."""
    candidates = star.songplay_rows(events.where(cal.on_utc_day("ts", day)), songs)
    wh.replace_day("songplays", rebuilt_day(wh.read("songplays"), candidates, day), day)
    return wh.read("songplays")


def replace_day_of_plays(spark: SparkSession, data_dir: str, day: date = date(2025, 12, 1)) -> DataFrame:
    """A stored fact with 2025-12-01 rebuilt from the staged events, replaced atomically."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.replace("songplays", staged.prior_songplays(spark, data_dir))
    return replace_day_job(wh, staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir), day)


def export_by_month(plays: DataFrame, location: str) -> DataFrame:
    """Write plays to ``year=/month=`` folders, replacing only the months present, and
    return the row count of each folder written."""
    day = cal.utc_date("start_time")
    out = plays.withColumn("year", F.year(day)).withColumn("month", F.month(day))
    # Range-partitioning on the play time gives each task a contiguous time range: a
    # month is spread over several tasks however many plays it holds, and each task
    # writes into one or two month folders.
    (out.repartitionByRange("start_time").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(location))
    months = out.select("year", "month").distinct()
    written = plays.sparkSession.read.parquet(location)
    return (written.join(months, ["year", "month"], "left_semi")
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("plays")))


def export_plays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play fact exported to year and month folders."""
    plays = star.songplay_rows(staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))
    return export_by_month(plays, scratch_path(spark, "export"))


def dedupe_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging events without verbatim repeats, replacing the table atomically."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.append(schemas.STAGING_EVENTS.name, staged.staged_events(spark, data_dir))
    wh.replace(schemas.STAGING_EVENTS.name, conform.dedupe_rows(wh.read(schemas.STAGING_EVENTS.name)))
    return wh.read(schemas.STAGING_EVENTS.name)


def merge_users(target: DataFrame, events: DataFrame) -> DataFrame:
    """One current row per user: the latest event's attributes for users seen in the
    events, otherwise the target's greatest row by level, names and gender."""
    source = conform.users_latest_level(events)
    order = F.struct(*[x for c in ("level", "first_name", "last_name", "gender")
                       for x in (F.col(c).isNotNull(), F.col(c))])
    kept = (target.groupBy("user_id")
            .agg(F.max_by(F.struct("first_name", "last_name", "gender", "level"), order).alias("p"))
            .select("user_id", "p.*"))
    return source.unionByName(kept.join(source.select("user_id"), "user_id", "left_anti"))


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored user dimension merged with the users in the staged events."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.replace("users", staged.prior_users(spark, data_dir))
    wh.replace("users", merge_users(wh.read("users"), staged.staged_events(spark, data_dir)))
    return wh.read("users")


def merge_songs(target: DataFrame, delivered: DataFrame) -> DataFrame:
    """Songs by id: a delivered song replaces the target row, others stay."""
    source = conform.songs_one_row(delivered.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()))
    return source.unionByName(target.join(source.select("song_id"), "song_id", "left_anti"))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-id song dimension merged with newly delivered song files."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.replace("songs", conform.songs_one_row(staged.staged_songs(spark, data_dir)))
    parsed = loading.load_song_files(wh, staged.song_docs(spark, data_dir))
    delivered = raw_json.good_songs(parsed)
    wh.replace("songs", merge_songs(wh.read("songs"), delivered))
    return wh.read("songs")


# Reference SQL (DuckDB dialect) over views named like the stored tables.
_PLAY_ROWS = """(SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM staged_events e JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL
    AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL)"""
_ORDER8 = ("start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST, "
           "artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST")

APPEND_NEW_SONGPLAYS_SQL = f"""
SELECT (SELECT max(songplay_id) FROM prior_songplays) + row_number() OVER (ORDER BY {_ORDER8}) AS songplay_id, *
FROM (SELECT * FROM {_PLAY_ROWS} c WHERE NOT EXISTS (
  SELECT 1 FROM prior_songplays p WHERE p.start_time IS NOT DISTINCT FROM c.start_time
    AND p.user_id IS NOT DISTINCT FROM c.user_id AND p.level IS NOT DISTINCT FROM c.level
    AND p.song_id IS NOT DISTINCT FROM c.song_id AND p.artist_id IS NOT DISTINCT FROM c.artist_id
    AND p.session_id IS NOT DISTINCT FROM c.session_id AND p.location IS NOT DISTINCT FROM c.location
    AND p.user_agent IS NOT DISTINCT FROM c.user_agent))
"""

_ON_DAY = "CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(start_time // 1000 AS BIGINT)) AS DATE) = DATE '2025-12-01'"

REPLACE_DAY_OF_PLAYS_SQL = f"""
SELECT * FROM prior_songplays WHERE NOT ({_ON_DAY})
UNION ALL
SELECT (SELECT max(songplay_id) FROM prior_songplays) + row_number() OVER (ORDER BY {_ORDER8}) AS songplay_id, *
FROM {_PLAY_ROWS} WHERE {_ON_DAY}
"""

EXPORT_PLAYS_BY_MONTH_SQL = f"""
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS plays
FROM (SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(start_time // 1000 AS BIGINT)) AS DATE) AS d
      FROM {_PLAY_ROWS}) GROUP BY 1, 2
"""

DEDUPE_STAGED_EVENTS_SQL = "SELECT DISTINCT * FROM staged_events"

UPSERT_USERS_SQL = """
WITH src AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
           row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, itemInSession DESC NULLS LAST,
             level DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS r
    FROM staged_events WHERE userId IS NOT NULL) WHERE r = 1),
tgt AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY level DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, gender DESC NULLS LAST) AS r FROM prior_users) WHERE r = 1)
SELECT * FROM src UNION ALL SELECT * FROM tgt WHERE user_id NOT IN (SELECT user_id FROM src)
"""
