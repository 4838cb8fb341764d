"""Named queries about the song catalogue: merged duplicates, artist payouts, misspelled songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merged_songs, misspellings, quality
from ..session import scratch_path
from ..sources import staged
from .star_tables import PLAY_ROWS_SQL


def merge_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which song id each id is merged into, and rebuild the play fact on the merged ids."""
    events, songs = staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir)
    path = scratch_path(spark, "merged-song-ids")
    merged_songs.merged_song_ids(songs).write.parquet(path)
    return merged_songs.merged_songplay_rows(events, songs, spark.read.parquet(path))


MERGE_DUPLICATE_SONGS_SQL = f"""
WITH RECURSIVE usable AS (
  SELECT DISTINCT song_id, artist_id, title, artist_name FROM staged_songs
  WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL),
links AS (SELECT DISTINCT x.song_id AS a, y.song_id AS b FROM usable x JOIN usable y USING (title, artist_name)),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
kept AS (SELECT a AS old_id, min(b) AS new_id FROM reached GROUP BY a),
artists AS (SELECT song_id AS new_id, min(artist_id) AS new_artist FROM usable GROUP BY song_id)
SELECT DISTINCT start_time, user_id, level, new_id AS song_id, new_artist AS artist_id, session_id, location, user_agent
FROM ({PLAY_ROWS_SQL}) p JOIN kept ON p.song_id = old_id JOIN artists USING (new_id)
"""


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each paying listener's monthly subscription divides among the artists they played."""
    return merged_songs.artist_payout_shares(merge_duplicate_songs(spark, data_dir))


ARTIST_PAYOUT_SHARES_SQL = f"""
WITH counts AS (
  SELECT CAST(date_trunc('month', make_timestamp(start_time * 1000)) AS DATE) AS month_start, user_id, artist_id, count(*) AS n
  FROM ({MERGE_DUPLICATE_SONGS_SQL}) WHERE lower(trim(level)) = 'paid' GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY month_start, user_id) AS share FROM counts)
SELECT month_start, artist_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners, sum(share) AS subscriptions
FROM shares GROUP BY ALL
"""


def misspelled_song_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue songs nearest to each played song that matches none, within two typing errors."""
    events, songs = staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir)
    unmatched = (quality.unmatched_plays(events, songs).where("reason = 'no_match'")
                 .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")))
    found = misspellings.suggest_songs(unmatched, songs.where("song_id is not null and artist_id is not null"))
    return found.select("song", "artist", "title", "artist_name", "edits", "plays")
