"""Named usage and catalogue reports over the stored staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import conform, star, usage
from ..sources import staged


def _plays(spark, data_dir):
    return star.songplay_rows(staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played catalogue songs with title and distinct listeners."""
    return usage.top_songs(_plays(spark, data_dir), conform.songs_one_row(staged.staged_songs(spark, data_dir)))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artists with name, distinct songs and listeners."""
    return usage.top_artists(_plays(spark, data_dir), conform.artists_one_row(staged.staged_songs(spark, data_dir)))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per UTC hour of day."""
    return usage.plays_by_hour(_plays(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per weekday, 0 for Sunday."""
    return usage.plays_by_weekday(_plays(spark, data_dir))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and plays per listener for each stored level."""
    return usage.plays_by_level(_plays(spark, data_dir))


def plays_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by the region code ending the location."""
    return usage.plays_by_region(_plays(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users, events and plays per UTC day."""
    return usage.daily_active_users(staged.staged_events(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and paying users per calendar month."""
    return usage.monthly_active_users(staged.staged_events(spark, data_dir))


def listening_seconds_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total listening seconds and plays per user."""
    return usage.listening_seconds_per_user(staged.staged_events(spark, data_dir))


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, events and share of events per client platform."""
    return usage.platform_share(staged.staged_events(spark, data_dir))


def page_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per page per UTC day."""
    return usage.page_counts_by_day(staged.staged_events(spark, data_dir))


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests per day with status 400 or above."""
    return usage.error_rate_by_day(staged.staged_events(spark, data_dir))


def weekly_song_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played songs of each ISO week."""
    return usage.weekly_song_rank(_plays(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each first-play week still playing k weeks later."""
    return usage.weekly_retention_cohorts(staged.staged_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching each step from activity to an upgrade submission."""
    return usage.upgrade_funnel(staged.staged_events(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user first and last activity, active days and days to first play."""
    return usage.user_activity_span(staged.staged_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled, when, and how much they played before."""
    return usage.churned_users(staged.staged_events(spark, data_dir))


def catalogue_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, release-year range and total duration per artist."""
    return usage.catalogue_by_artist(conform.songs_one_row(staged.staged_songs(spark, data_dir)))


def plays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with user, song, artist and time attributes, never multiplied."""
    events = staged.staged_events(spark, data_dir)
    songs = staged.staged_songs(spark, data_dir)
    return usage.plays_enriched(star.songplay_rows(events, songs), conform.users_latest_level(events),
                                conform.songs_one_row(songs), conform.artists_one_row(songs))


def users_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the attributes of their latest event."""
    return conform.users_latest_level(staged.staged_events(spark, data_dir))


def songs_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song id, the most frequent combination winning."""
    return conform.songs_one_row(staged.staged_songs(spark, data_dir))


def artists_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist id, preferring rows with coordinates and a location."""
    return conform.artists_one_row(staged.staged_songs(spark, data_dir))


# Reference SQL (DuckDB dialect) for the reports, over views named like the stored tables.
_PLAYS = """(SELECT DISTINCT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM staged_events e JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.userId IS NOT NULL
    AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL)"""
_SECOND = "(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({c} // 1000 AS BIGINT)))"
_DAY = "CAST(" + _SECOND + " AS DATE)"

SONGS_ONE_ROW_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY n DESC, title ASC NULLS LAST,
         artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS r
  FROM (SELECT song_id, title, artist_id, year, duration, count(*) AS n FROM staged_songs
        WHERE song_id IS NOT NULL GROUP BY ALL)) WHERE r = 1
"""

ARTISTS_ONE_ROW_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY
         (artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL) DESC,
         (artist_location IS NOT NULL AND trim(artist_location) <> '') DESC, n DESC,
         artist_name ASC NULLS LAST, artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
         artist_longitude ASC NULLS LAST) AS r
  FROM (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n
        FROM staged_songs WHERE artist_id IS NOT NULL GROUP BY ALL)) WHERE r = 1
"""

USERS_LATEST_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, itemInSession DESC NULLS LAST,
           level DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS r
  FROM staged_events WHERE userId IS NOT NULL) WHERE r = 1
"""

TOP_SONGS_SQL = f"""
WITH p AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM {_PLAYS} GROUP BY song_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, * FROM p)
SELECT r.rank, r.song_id, o.title, r.plays, r.listeners FROM r LEFT JOIN ({SONGS_ONE_ROW_SQL}) o USING (song_id)
WHERE r.rank <= 10
"""

TOP_ARTISTS_SQL = f"""
WITH p AS (SELECT artist_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
                  count(DISTINCT user_id) AS listeners FROM {_PLAYS} GROUP BY artist_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INT) AS rank, * FROM p)
SELECT r.rank, r.artist_id, o.name, r.plays, r.songs, r.listeners
FROM r LEFT JOIN ({ARTISTS_ONE_ROW_SQL}) o USING (artist_id) WHERE r.rank <= 10
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_SECOND.format(c='start_time')}) AS INT) AS hour, count(*) AS plays,
       count(DISTINCT user_id) AS listeners FROM {_PLAYS} GROUP BY 1
"""

PLAYS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({_SECOND.format(c='start_time')}) AS INT) AS weekday, count(*) AS plays,
       count(DISTINCT user_id) AS listeners FROM {_PLAYS} GROUP BY 1
"""

PLAYS_BY_LEVEL_SQL = f"""
SELECT level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / count(DISTINCT user_id) AS plays_per_listener FROM {_PLAYS} GROUP BY level
"""

PLAYS_BY_REGION_SQL = f"""
SELECT CASE WHEN strpos(location, ',') > 0 THEN trim(split_part(location, ',', -1)) END AS region,
       count(*) AS plays, count(DISTINCT user_id) AS listeners FROM {_PLAYS} GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY.format(c='ts')} AS day, count(DISTINCT userId) AS active_users, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM staged_events WHERE ts IS NOT NULL AND userId IS NOT NULL GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', {_DAY.format(c='ts')}) AS DATE) AS month_start, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE lower(trim(level)) = 'paid') AS paid_users
FROM staged_events WHERE ts IS NOT NULL AND userId IS NOT NULL GROUP BY 1
"""

LISTENING_SECONDS_PER_USER_SQL = """
SELECT userId AS user_id, count(*) AS plays, CAST(coalesce(sum(length), 0) AS DECIMAL(28,0)) AS seconds
FROM (SELECT DISTINCT * FROM staged_events WHERE page = 'NextSong' AND userId IS NOT NULL) GROUP BY 1
"""

PLATFORM_SHARE_SQL = """
WITH r AS (SELECT userId, CASE WHEN strpos(userAgent, '(') > 0 THEN
             trim(regexp_extract(substr(userAgent, strpos(userAgent, '(') + 1), '^([^;)]*)', 1)) END AS platform
           FROM staged_events WHERE userId IS NOT NULL)
SELECT platform, count(DISTINCT userId) AS users, count(*) AS events,
       count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY platform
"""

PAGE_COUNTS_BY_DAY_SQL = f"""
SELECT {_DAY.format(c='ts')} AS day, page, count(*) AS events, count(DISTINCT userId) AS users
FROM staged_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""

ERROR_RATE_BY_DAY_SQL = f"""
SELECT {_DAY.format(c='ts')} AS day, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       (count(*) FILTER (WHERE status >= 400)) / count(*) AS error_rate
FROM staged_events WHERE ts IS NOT NULL AND status IS NOT NULL GROUP BY 1
"""

WEEKLY_SONG_RANK_SQL = f"""
SELECT week_start, CAST(rank AS INT) AS rank, song_id, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS rank FROM (
    SELECT CAST(date_trunc('week', {_DAY.format(c='start_time')}) AS DATE) AS week_start, song_id, count(*) AS plays
    FROM {_PLAYS} GROUP BY 1, 2)) WHERE rank <= 5
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT userId, ts, CAST(date_trunc('week', {_DAY.format(c='ts')}) AS DATE) AS wk FROM staged_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, CAST(date_trunc('week', {_DAY.format(c='min(ts)')}) AS DATE) AS cohort_week FROM p GROUP BY userId),
a AS (SELECT DISTINCT userId, wk FROM p),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((a.wk - c.cohort_week) // 7 AS INT) AS week_offset, count(*) AS active_users, s.cohort_size
FROM a JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY c.cohort_week, 2, s.cohort_size
"""

UPGRADE_FUNNEL_SQL = """
WITH r AS (SELECT * FROM staged_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
u AS (SELECT userId, min(ts) FILTER (WHERE page = 'Upgrade') AS up FROM r GROUP BY userId),
n AS (SELECT (SELECT count(*) FROM u) AS a,
             (SELECT count(*) FROM u WHERE up IS NOT NULL) AS v,
             (SELECT count(DISTINCT r.userId) FROM r JOIN u USING (userId)
               WHERE r.page = 'Submit Upgrade' AND r.ts >= u.up) AS s)
SELECT 1 AS step, 'active' AS step_name, a AS users, a / a AS share FROM n
UNION ALL SELECT 2, 'viewed_upgrade', v, v / a FROM n
UNION ALL SELECT 3, 'submitted_upgrade', s, s / a FROM n
"""

USER_ACTIVITY_SPAN_SQL = f"""
SELECT userId AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT {_DAY.format(c='ts')}) AS active_days,
       min(ts) FILTER (WHERE page = 'NextSong') AS first_play_ts, min(registration) AS registration,
       CAST(floor((min(ts) FILTER (WHERE page = 'NextSong') - min(registration)) / 86400000) AS BIGINT) AS days_to_first_play
FROM staged_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY userId
"""

CHURNED_USERS_SQL = f"""
WITH r AS (SELECT * FROM staged_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, min(ts) AS cancel_ts FROM r WHERE page = 'Cancellation Confirmation' GROUP BY userId)
SELECT c.userId AS user_id, c.cancel_ts,
       (SELECT min(ts) FROM r WHERE r.userId = c.userId) AS first_ts,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r WHERE r.userId = c.userId AND page = 'NextSong'
                              AND ts < c.cancel_ts)) AS plays_before,
       (SELECT count(DISTINCT {_DAY.format(c='ts')}) FROM r WHERE r.userId = c.userId AND ts <= c.cancel_ts) AS active_days
FROM c
"""

CATALOGUE_BY_ARTIST_SQL = f"""
SELECT artist_id, count(*) AS songs, min(year) FILTER (WHERE year <> 0) AS first_year,
       max(year) FILTER (WHERE year <> 0) AS last_year,
       CAST(coalesce(sum(duration), 0) AS DECIMAL(28,0)) AS total_duration
FROM ({SONGS_ONE_ROW_SQL}) WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

PLAYS_ENRICHED_SQL = f"""
SELECT p.*, u.first_name, u.last_name, u.gender, s.title, s.duration, a.name AS artist_name,
       CAST(hour({_SECOND.format(c='p.start_time')}) AS INT) AS hour,
       CAST(dayofweek({_SECOND.format(c='p.start_time')}) AS INT) AS weekday
FROM {_PLAYS} p LEFT JOIN (SELECT user_id, first_name, last_name, gender FROM ({USERS_LATEST_LEVEL_SQL})) u
  ON u.user_id = p.user_id
LEFT JOIN (SELECT song_id, title, duration FROM ({SONGS_ONE_ROW_SQL})) s ON s.song_id = p.song_id
LEFT JOIN (SELECT artist_id, name FROM ({ARTISTS_ONE_ROW_SQL})) a ON a.artist_id = p.artist_id
"""


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the largest number of songs playing at the same moment, and when."""
    return usage.peak_concurrent_plays(staged.staged_events(spark, data_dir))


PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT userId, sessionId, ts, artist, song, length FROM staged_events
           WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0),
q AS (SELECT ts AS s, CAST(ts + 1000 * length AS BIGINT) AS e FROM p),
m AS (SELECT s AS t FROM q UNION SELECT unnest(range((s // 86400000 + 1) * 86400000, e, 86400000)) FROM q),
c AS (SELECT t, count(*) AS n FROM m JOIN q ON q.s <= t AND t < q.e GROUP BY t),
r AS (SELECT t, n, t // 86400000 AS d, row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) AS k FROM c)
SELECT DATE '1970-01-01' + CAST(d AS INT) AS day, n AS peak_plays, t AS peak_ts FROM r WHERE k = 1
"""
