"""Named queries over the staging tables: the star builders and their building blocks.

The ``build_*`` queries run the real writer into a fresh warehouse under the shared
checkpoint folder and return the table as stored, so the write path and its NOT NULL
guard are exercised every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import star
from ..session import scratch_path
from ..sources import staged
from ..sources.warehouse import Warehouse
from . import builders


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def filter_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid NextSong events with a time and a user, projected and renamed."""
    return star.play_events(staged.staged_events(spark, data_dir))


def join_events_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event left-joined to catalogue rows on exact title and artist name."""
    return star.join_events_songs(staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event ts with its whole-second UTC timestamp without zone."""
    return star.epoch_to_timestamp(staged.staged_events(spark, data_dir))


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play fact with generated keys 0..n-1, appended to a fresh songplays table."""
    wh = _fresh_warehouse(spark)
    builders.write_songplays(wh, staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))
    return wh.read("songplays")


def assign_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play fact numbered by its position in the order of all eight columns."""
    rows = star.songplay_rows(staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir),
                              range_partitioned=True)
    return builders.numbered_songplays(rows, 0)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension appended to a fresh users table."""
    wh = _fresh_warehouse(spark)
    builders.write_users(wh, staged.staged_events(spark, data_dir))
    return wh.read("users")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song dimension appended to a fresh songs table (fails on a NULL artist_id)."""
    wh = _fresh_warehouse(spark)
    builders.write_songs(wh, staged.staged_songs(spark, data_dir))
    return wh.read("songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist dimension appended to a fresh artists table."""
    wh = _fresh_warehouse(spark)
    builders.write_artists(wh, staged.staged_songs(spark, data_dir))
    return wh.read("artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension appended to a fresh time table."""
    wh = _fresh_warehouse(spark)
    builders.write_time(wh, staged.staged_events(spark, data_dir))
    return wh.read("time")


def play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's eight columns without a key (the input of most reports)."""
    return star.songplay_rows(staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))




# Reference SQL (DuckDB dialect) stating what each query returns, over views named like
# the stored tables. Tests compare the Spark results with these.
PLAY_ROWS_SQL = """
SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM staged_events e JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL
  AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
"""

FILTER_PLAY_EVENTS_SQL = """
SELECT ts AS start_time, userId AS user_id, level, song, artist, sessionId AS session_id,
       location, userAgent AS user_agent
FROM staged_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL
"""

JOIN_EVENTS_SONGS_SQL = """
SELECT e.ts, e.userId, e.page, e.song, e.artist, e.sessionId, e.itemInSession, s.song_id, s.artist_id
FROM staged_events e LEFT JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name
"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT ts, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(ts // 1000 AS BIGINT)) AS start_time
FROM (SELECT DISTINCT ts FROM staged_events WHERE ts IS NOT NULL)
"""

ASSIGN_PLAY_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST,
         location NULLS FIRST, user_agent NULLS FIRST) - 1 AS songplay_id, *
FROM ({PLAY_ROWS_SQL})
"""

BUILD_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM staged_events WHERE userId IS NOT NULL
"""

BUILD_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL
"""

BUILD_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM staged_songs WHERE artist_id IS NOT NULL
"""

BUILD_TIME_SQL = """
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(ts // 1000 AS BIGINT)) AS start_time
      FROM staged_events WHERE ts IS NOT NULL)
"""
