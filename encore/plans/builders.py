"""Writers of the five star tables: build, guard required columns, append one batch.

Each writer reads only the staging DataFrames it is given, so the five can run in any
order. The NOT NULL guard is part of the write projection: a NULL fails the write job
before its batch is published, leaving the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators import star
from ..operators.keys import sequential_ids
from ..operators.quality import guard_not_null
from ..sources.warehouse import Warehouse


def next_songplay_id(wh: Warehouse) -> int:
    """One past the largest stored songplay_id, 0 for an empty fact (single writer)."""
    row = wh.read("songplays").agg(F.max("songplay_id")).first()
    return 0 if row[0] is None else int(row[0]) + 1


def numbered_songplays(rows: DataFrame, start: int = 0) -> DataFrame:
    """Number distinct play rows from ``start`` in the order of all eight columns, so the
    same input always gives each play the same key."""
    numbered = sequential_ids(rows, schemas.PLAY_COLUMNS, "songplay_id", start)
    return star.conform(numbered, schemas.SONGPLAYS)


def write_songplays(wh: Warehouse, events: DataFrame, songs: DataFrame, tag: str | None = None) -> str:
    rows = star.songplay_rows(events, songs, range_partitioned=True)
    fact = numbered_songplays(rows, next_songplay_id(wh))
    return wh.append("songplays", guard_not_null(fact, schemas.SONGPLAYS.required), tag)


def write_users(wh: Warehouse, events: DataFrame, tag: str | None = None) -> str:
    rows = star.conform(star.users_rows(events), schemas.USERS)
    return wh.append("users", guard_not_null(rows, schemas.USERS.required), tag)


def write_songs(wh: Warehouse, songs: DataFrame, tag: str | None = None) -> str:
    rows = star.conform(star.songs_rows(songs), schemas.SONGS)
    return wh.append("songs", guard_not_null(rows, schemas.SONGS.required), tag)


def write_artists(wh: Warehouse, songs: DataFrame, tag: str | None = None) -> str:
    rows = star.conform(star.artists_rows(songs), schemas.ARTISTS)
    return wh.append("artists", guard_not_null(rows, schemas.ARTISTS.required), tag)


def write_time(wh: Warehouse, events: DataFrame, tag: str | None = None) -> str:
    rows = star.conform(star.time_rows(events), schemas.TIME)
    return wh.append("time", guard_not_null(rows, schemas.TIME.required), tag)
