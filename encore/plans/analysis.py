"""Named queries: data-quality reports, timelines, sessions, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import match_key
from ..operators import graph, intervals, quality, row_keys, sketches, star, timeline
from ..operators.scalars import with_scalars
from ..session import scratch_path
from ..sources import staged


def _ev(spark, d):
    return staged.staged_events(spark, d)


def _so(spark, d):
    return staged.staged_songs(spark, d)


def _plays(spark, d):
    return star.songplay_rows(_ev(spark, d), _so(spark, d))


# -- quality ------------------------------------------------------------------------------

def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the staging columns feeding required star columns."""
    return quality.null_report(_ev(spark, data_dir), _so(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared dimension keys held by more than one built row."""
    ev, so = _ev(spark, data_dir), _so(spark, data_dir)
    parts = [quality.duplicate_keys(star.users_rows(ev), "users", "user_id"),
             quality.duplicate_keys(star.songs_rows(so), "songs", "song_id"),
             quality.duplicate_keys(star.artists_rows(so), "artists", "artist_id"),
             quality.duplicate_keys(star.time_rows(ev), "time", "start_time")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def string_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging text values over their declared byte limits, per table and column."""
    return quality.string_length_violations({
        "staged_events": (_ev(spark, data_dir), schemas.STAGING_EVENTS),
        "staged_songs": (_so(spark, data_dir), schemas.STAGING_SONGS)})


def staging_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimal column combinations that identify a row of each staging table."""
    tables = {"staged_events": _ev(spark, data_dir), "staged_songs": _so(spark, data_dir)}
    keys = [(name, ",".join(key)) for name, table in tables.items() for key in row_keys.minimal_keys(table)]
    return spark.createDataFrame(keys, "table_name string, key_columns string")


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the stored fact missing from their dimension, with plays affected."""
    return quality.orphan_keys(staged.prior_songplays(spark, data_dir), staged.prior_users(spark, data_dir),
                               _so(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play events the fact drops, with the reason."""
    return quality.unmatched_plays(_ev(spark, data_dir), _so(spark, data_dir))


def catalogue_title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and artist-name pairs with several song ids, and the plays they multiply."""
    return quality.catalogue_title_conflicts(_so(spark, data_dir), _ev(spark, data_dir))


def repeated_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events logged more than once, with copies and distinct variants."""
    return quality.repeated_events(_ev(spark, data_dir))


def normalized_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play fact with a match that ignores case, NFC form and stray white space."""
    return tolerant_songplay_rows(_ev(spark, data_dir), _so(spark, data_dir))


def tolerant_songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Play rows matched on normalised title and artist name.

    The normalisation runs once per distinct text value (titles, names and the events'
    song and artist values), not once per event, and both sides then join on the keys."""
    e = events.where((F.col("page") == star.PLAY_PAGE) & F.col("ts").isNotNull() & F.col("userId").isNotNull()
                     & F.col("song").isNotNull() & F.col("artist").isNotNull())
    s = songs.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
                    & F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    texts = (e.select(F.col("song").alias("t")).union(e.select(F.col("artist").alias("t")))
             .union(s.select(F.col("title").alias("t"))).union(s.select(F.col("artist_name").alias("t")))
             .distinct())
    keys = texts.select("t", match_key("t").alias("k"))
    ek = (e.join(keys.withColumnRenamed("t", "song").withColumnRenamed("k", "_sk"), "song")
          .join(keys.withColumnRenamed("t", "artist").withColumnRenamed("k", "_ak"), "artist"))
    sk = (s.select("title", "artist_name", "song_id", "artist_id").distinct()
          .join(keys.withColumnRenamed("t", "title").withColumnRenamed("k", "_sk"), "title")
          .join(keys.withColumnRenamed("t", "artist_name").withColumnRenamed("k", "_ak"), "artist_name")
          .select("_sk", "_ak", "song_id", "artist_id").distinct())
    j = ek.join(sk, ["_sk", "_ak"])
    return (j.select(F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id",
                     "artist_id", F.col("sessionId").alias("session_id"), "location",
                     F.col("userAgent").alias("user_agent"))
            .distinct())


def join_key_skew(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The play-match join keys (artist, song) and artists holding the largest shares of
    play events, to decide where salting or a wider bucket count is needed."""
    plays = _ev(spark, data_dir).where((F.col("page") == star.PLAY_PAGE) & F.col("song").isNotNull()
                                       & F.col("artist").isNotNull())
    per_key = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("events"))
    per_artist = per_key.groupBy("artist").agg(F.sum("events").alias("events")).withColumn("song", F.lit(None).cast("string"))
    keys = per_key.withColumn("level", F.lit("artist_song")).unionByName(per_artist.withColumn("level", F.lit("artist")))
    total = plays.agg(F.count(F.lit(1)).alias("_total"))
    ranked = keys.orderBy(F.col("events").desc(), "level", "artist", "song").limit(top)
    return with_scalars(ranked, total).select("level", "artist", "song", "events",
                                              (F.col("events") / F.col("_total")).alias("share"))


# -- timelines and sessions --------------------------------------------------------------

def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's level as validity intervals, one row per stretch, and read them back."""
    path = scratch_path(spark, "user-level-history")
    timeline.user_level_history(_ev(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def level_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upgrade or downgrade between a user's consecutive events."""
    return timeline.level_change_events(_ev(spark, data_dir))


def session_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page sequences that lead to upgrades, downgrades and cancellations."""
    return timeline.page_paths(_ev(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, events, plays and distinct songs of each logged session."""
    return timeline.session_summary(_ev(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from event times with a 30-minute inactivity gap."""
    return timeline.sessionize_by_gap(_ev(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one song directly follows another within a session."""
    return timeline.song_transitions(_ev(spark, data_dir))


# -- graphs -----------------------------------------------------------------------------

def artist_listening_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists grouped into communities linked by being played in one session."""
    return graph.artist_components(_plays(spark, data_dir))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk (PageRank) score of each song over session transitions."""
    return graph.transition_rank(timeline.song_transitions(_ev(spark, data_dir)))


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's five most similar songs by cosine similarity of listener sets."""
    return graph.similar_songs(_plays(spark, data_dir))


# -- sketches and samples ----------------------------------------------------------------

def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per song."""
    return sketches.approx_listeners_per_song(_plays(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day and over the whole span."""
    return sketches.approx_daily_listeners(_ev(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of logged session length."""
    return sketches.approx_quantiles(timeline.session_summary(_ev(spark, data_dir)), "duration_ms")


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least 1% of all plays, with approximate counts."""
    return sketches.heavy_hitters(_plays(spark, data_dir), "song_id")


def sample_plays_by_level(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 10% sample of plays, at the same rate in every level."""
    return sketches.stratified_sample(_plays(spark, data_dir), "level", 0.1, seed)


# Reference SQL (DuckDB dialect) over views named like the stored tables.
_DAY = "CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({c} // 1000 AS BIGINT)) AS DATE)"

NULL_REPORT_SQL = """
SELECT 'staged_events' AS table_name, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS null_count,
       count(*) AS rows_total FROM staged_events
UNION ALL SELECT 'staged_events', 'userId', count(*) FILTER (WHERE userId IS NULL), count(*) FROM staged_events
UNION ALL SELECT 'staged_songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL), count(*) FROM staged_songs
UNION ALL SELECT 'staged_songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), count(*) FROM staged_songs
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count FROM (
  SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM staged_events WHERE userId IS NOT NULL)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM staged_songs
  WHERE artist_id IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
"""

_TEXT_LIMITS_EVENTS = {"artist": 65535, "auth": 256, "firstName": 256, "gender": 1, "lastName": 256,
                       "level": 4, "location": 256, "method": 3, "page": 256, "song": 256, "userAgent": 256}
_TEXT_LIMITS_SONGS = {"artist_id": 256, "artist_location": 256, "artist_name": 65535, "song_id": 256,
                      "title": 256}

STRING_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE octet_length(encode({c})) > {n}) "
     f"AS violations, CAST(max(octet_length(encode({c}))) AS INT) AS max_bytes FROM {t} "
     f"HAVING count(*) FILTER (WHERE octet_length(encode({c})) > {n}) > 0"
     for t, limits in (("staged_events", _TEXT_LIMITS_EVENTS), ("staged_songs", _TEXT_LIMITS_SONGS))
     for c, n in limits.items()])

ORPHAN_KEY_REPORT_SQL = """
SELECT 'users' AS dimension, CAST(user_id AS VARCHAR) AS key_value, count(*) AS plays FROM prior_songplays
WHERE user_id NOT IN (SELECT user_id FROM prior_users) GROUP BY 2
UNION ALL SELECT 'songs', song_id, count(*) FROM prior_songplays
WHERE song_id NOT IN (SELECT song_id FROM staged_songs WHERE song_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'artists', artist_id, count(*) FROM prior_songplays
WHERE artist_id NOT IN (SELECT artist_id FROM staged_songs WHERE artist_id IS NOT NULL) GROUP BY 2
"""

UNMATCHED_PLAYS_SQL = """
SELECT ts, userId, sessionId, itemInSession, song, artist,
  CASE WHEN song IS NULL OR artist IS NULL THEN 'no_song'
       WHEN NOT EXISTS (SELECT 1 FROM staged_songs s WHERE s.title = e.song AND s.artist_name = e.artist) THEN 'no_match'
       ELSE 'no_ids' END AS reason
FROM staged_events e
WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staged_songs s WHERE s.title = e.song AND s.artist_name = e.artist
                  AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL)
"""

CATALOGUE_TITLE_CONFLICTS_SQL = """
SELECT c.title, c.artist_name, c.song_ids,
  (SELECT count(*) FROM staged_events e WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL
     AND e.song = c.title AND e.artist = c.artist_name) AS plays
FROM (SELECT title, artist_name, count(DISTINCT song_id) AS song_ids FROM staged_songs
      WHERE title IS NOT NULL AND artist_name IS NOT NULL AND song_id IS NOT NULL
      GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2) c
"""

REPEATED_EVENT_REPORT_SQL = """
SELECT userId, sessionId, ts, page, song, artist, sum(n) AS copies, count(*) AS variants FROM (
  SELECT *, count(*) AS n FROM staged_events GROUP BY ALL)
GROUP BY userId, sessionId, ts, page, song, artist HAVING sum(n) >= 2
"""

_LEVEL_ROWS = """(SELECT DISTINCT userId AS user_id, ts, itemInSession, lower(trim(level)) AS level
  FROM staged_events WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL)"""

LEVEL_CHANGE_EVENTS_SQL = f"""
SELECT user_id, ts, prev AS from_level, level AS to_level FROM (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, itemInSession NULLS FIRST, level) AS prev
  FROM {_LEVEL_ROWS}) WHERE prev IS NOT NULL AND prev <> level
"""

USER_LEVEL_HISTORY_SQL = f"""
SELECT user_id, level, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, itemInSession NULLS FIRST, level) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, itemInSession NULLS FIRST, level) IS NULL AS is_current
FROM (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, itemInSession NULLS FIRST, level) AS prev
      FROM {_LEVEL_ROWS}) WHERE prev IS NULL OR prev <> level
"""

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       max(ts) - min(ts) AS duration_ms, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN struct_pack(s := song, a := artist) END) AS distinct_songs
FROM (SELECT DISTINCT * FROM staged_events WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL)
GROUP BY 1, 2
"""

SESSIONIZE_BY_GAP_SQL = """
SELECT user_id, CAST(session_seq AS INT) AS session_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_seq
      FROM (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
            FROM (SELECT DISTINCT userId AS user_id, ts FROM staged_events WHERE userId IS NOT NULL AND ts IS NOT NULL)))
GROUP BY user_id, session_seq
"""

SONG_TRANSITIONS_SQL = """
SELECT from_artist, from_song, to_artist, to_song, count(*) AS transitions FROM (
  SELECT artist AS from_artist, song AS from_song,
         lead(artist) OVER w AS to_artist, lead(song) OVER w AS to_song, lead(ts) OVER w AS nts
  FROM (SELECT DISTINCT * FROM staged_events WHERE page = 'NextSong' AND userId IS NOT NULL
        AND sessionId IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL)
  WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS FIRST, song, artist))
WHERE nts IS NOT NULL GROUP BY ALL
"""

NORMALIZED_TITLE_MATCH_SQL = """
SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM staged_events e JOIN staged_songs s
  ON lower(trim(regexp_replace(nfc_normalize(e.song), '\\s+', ' ', 'g'))) = lower(trim(regexp_replace(nfc_normalize(s.title), '\\s+', ' ', 'g')))
 AND lower(trim(regexp_replace(nfc_normalize(e.artist), '\\s+', ' ', 'g'))) = lower(trim(regexp_replace(nfc_normalize(s.artist_name), '\\s+', ' ', 'g')))
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL
  AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
"""

JOIN_KEY_SKEW_SQL = """
WITH p AS (SELECT artist, song FROM staged_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
k AS (SELECT 'artist_song' AS level, artist, song, count(*) AS events FROM p GROUP BY artist, song
      UNION ALL SELECT 'artist', artist, NULL, count(*) FROM p GROUP BY artist)
SELECT level, artist, song, events, events / (SELECT count(*) FROM p) AS share FROM k
ORDER BY events DESC, level NULLS FIRST, artist NULLS FIRST, song NULLS FIRST LIMIT 20
"""


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays (time, user, song, artist) whose rows differ between the stored fact and the one
    rebuilt from staging, to read before a switch-over."""
    stored = staged.prior_songplays(spark, data_dir)
    rebuilt = star.songplay_rows(staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))
    return quality.differing_plays(stored, rebuilt)


FACT_RECONCILIATION_SQL = """
WITH rebuilt AS (
  SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id, e.sessionId AS session_id,
         e.location, e.userAgent AS user_agent
  FROM staged_events e JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL),
both_sides AS (
  SELECT start_time, user_id, song_id, artist_id, level, session_id, location, user_agent, 1 AS a, 0 AS b FROM prior_songplays
  UNION ALL
  SELECT start_time, user_id, song_id, artist_id, level, session_id, location, user_agent, 0, 1 FROM rebuilt),
rows_of AS (SELECT start_time, user_id, song_id, artist_id, sum(a) AS a, sum(b) AS b FROM both_sides
            GROUP BY start_time, user_id, song_id, artist_id, level, session_id, location, user_agent)
SELECT start_time, user_id, song_id, artist_id,
       CASE WHEN sum(b) = 0 THEN 'only_stored' WHEN sum(a) = 0 THEN 'only_rebuilt' ELSE 'changed' END AS status,
       CAST(sum(a) AS BIGINT) AS stored_rows, CAST(sum(b) AS BIGINT) AS rebuilt_rows
FROM rows_of GROUP BY ALL HAVING bool_or(a <> b)
"""


# -- shared accounts and users over time ------------------------------------------------------

def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of one account that ran at the same time, a sign that several people share it."""
    pairs = intervals.overlapping_pairs(timeline.session_spans(_ev(spark, data_dir)), "user_id", "session_id", "first_ts", "last_ts")
    return pairs.select("user_id", F.col("first").alias("session_id"), F.col("second").alias("other_session_id"),
                        F.col("start").alias("overlap_from"), F.col("end").alias("overlap_to"))


OVERLAPPING_SESSIONS_SQL = """
WITH s AS (SELECT userId AS u, sessionId AS s, min(ts) AS a, max(ts) AS b FROM staged_events
           WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT x.u AS user_id, x.s AS session_id, y.s AS other_session_id, greatest(x.a, y.a) AS overlap_from, least(x.b, y.b) AS overlap_to
FROM s x JOIN s y ON x.u = y.u AND x.s < y.s AND x.a <= y.b AND y.a <= x.b
"""


def plays_with_user_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored play with its user's name, gender and level as they were at that time."""
    events = _ev(spark, data_dir).select(F.col("userId").alias("user_id"), F.col("ts").alias("start_time"), "itemInSession",
                                         F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
    plays = staged.prior_songplays(spark, data_dir).select("songplay_id", "start_time", "user_id")
    return timeline.values_at(plays, events, "user_id", "start_time", ["first_name", "last_name", "gender", "level"], "itemInSession")


def _value_at_play_time(column: str, name: str) -> str:
    return f"""(SELECT {column} FROM staged_events e WHERE e.userId = p.user_id AND e.ts <= p.start_time AND {column} IS NOT NULL
        ORDER BY ts DESC, itemInSession DESC NULLS LAST, {column} DESC LIMIT 1) AS {name}"""


PLAYS_WITH_USER_AT_PLAY_TIME_SQL = f"""
SELECT songplay_id, start_time, user_id, {_value_at_play_time("firstName", "first_name")}, {_value_at_play_time("lastName", "last_name")},
    {_value_at_play_time("gender", "gender")}, {_value_at_play_time("e.level", "level")}
FROM prior_songplays p
"""
