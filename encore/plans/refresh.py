"""The nightly refresh: load newly delivered files and add to each star table what it lacks.

A run first stores the list of its new files, then works through its steps. Each step
publishes one batch tagged with the run, so a run that stopped is finished by the next call,
from its first missing step on, before newer files are looked at.

The fact is maintained by its changes. New events are matched to the whole catalogue and all
events to new catalogue rows, so a play enters when the later of the two arrives. What the
tables already hold is left out by comparing whole rows; it is never written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import calendar as cal
from ..operators import star
from ..operators.quality import guard_not_null
from ..session import scratch_path
from ..sources import staged
from ..sources.warehouse import Warehouse
from . import loading
from .jobs import STEP_TABLE, STEPS, JobStopped, new_songplays, null_safe_anti, table_counts

LOADED_FILES = "loaded_files"
LOADED_FILES_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("file", T.StringType())])


def delivered_files(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Each log and song file once."""
    logs = lines.select(F.lit("log").alias("source"), F.col("log_file").alias("file"))
    return logs.unionByName(docs.select(F.lit("song").alias("source"), F.col("song_file").alias("file"))).distinct()


def refresh(wh: Warehouse, lines: DataFrame, docs: DataFrame, stop_after: str | None = None) -> None:
    """Bring all tables up to date with the files in ``lines`` and ``docs``.

    Both may hold any files delivered so far; those loaded by an earlier run are skipped by
    name. Without new files nothing is written. ``stop_after`` ends the run after a step, as
    a failure would."""
    runs = wh.finished_tags(LOADED_FILES)
    if runs:
        _finish(wh, runs[-1], lines, docs, stop_after)
    new = delivered_files(lines, docs).join(wh.read(LOADED_FILES, LOADED_FILES_SCHEMA), ["source", "file"], "left_anti")
    if new.isEmpty():
        return
    run = f"refresh-{uuid.uuid4().hex[:12]}"
    wh.append(LOADED_FILES, new, run)
    _finish(wh, run, lines, docs, stop_after)


def _finish(wh: Warehouse, run: str, lines: DataFrame, docs: DataFrame, stop_after: str | None) -> None:
    """Work through the steps of a run that have not finished yet."""
    for step in STEPS:
        if not wh.has_batch(STEP_TABLE[step], run):
            if step == "load_events":
                loading.load_event_log(wh, _files_of(wh, run, lines, "log", "log_file"), tag=run)
            elif step == "load_songs":
                loading.load_song_files(wh, _files_of(wh, run, docs, "song", "song_file"), tag=run)
            else:
                wh.append(STEP_TABLE[step], missing_rows(wh, run, step), run)
            if step == stop_after:
                raise JobStopped(f"{run} stopped after {step}")


def _files_of(wh: Warehouse, run: str, rows: DataFrame, source: str, name: str) -> DataFrame:
    batch = next(path for _, _, tag, path in wh.live_batches(LOADED_FILES) if tag == run)
    files = wh.spark.read.schema(LOADED_FILES_SCHEMA).parquet(batch).where(F.col("source") == source)
    return rows.join(files.select(F.col("file").alias(name)), name, "left_semi").select(*rows.columns)


def missing_rows(wh: Warehouse, run: str, table: str) -> DataFrame:
    """Rows of a star table that follow from a run's staging rows and are not stored yet."""
    spec, stored = schemas.BY_NAME[table], wh.read(table)
    new_events = wh.added(schemas.STAGING_EVENTS.name, run)
    new_songs = wh.added(schemas.STAGING_SONGS.name, run)
    if table == "songplays":
        by_event = star.songplay_rows(new_events, wh.read(schemas.STAGING_SONGS.name))
        by_song = star.songplay_rows(wh.read(schemas.STAGING_EVENTS.name), new_songs)
        rows = new_songplays(stored, by_event.unionByName(by_song).distinct())
    else:
        build: dict[str, Callable[[], DataFrame]] = {
            "users": lambda: star.users_rows(new_events), "time": lambda: star.time_rows(new_events),
            "songs": lambda: star.songs_rows(new_songs), "artists": lambda: star.artists_rows(new_songs)}
        rows = null_safe_anti(star.conform(build[table](), spec), stored, spec.names)
    return guard_not_null(rows, spec.required)


def incremental_elt_run(spark: SparkSession, data_dir: str, first_until: datetime = datetime(2025, 12, 16),
                        first_songs_before: str = "song_data/I") -> DataFrame:
    """Table sizes after each of two deliveries: log files up to a time with the first part of
    the catalogue, then everything else."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    lines, docs = staged.event_lines(spark, data_dir), staged.song_docs(spark, data_dir)
    sizes = []
    for part in ((lines.where(F.col("file_time") <= cal.ntz_literal(first_until)), docs.where(F.col("song_file") < first_songs_before)), (lines, docs)):
        refresh(wh, *part)
        sizes.append({r.table_name: r.row_count for r in table_counts(wh).collect()})
    return spark.createDataFrame([(t, sizes[0][t], sizes[1][t]) for t in sizes[0]], "table_name string, rows_first bigint, rows_final bigint")
