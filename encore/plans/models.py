"""Named model queries: churn and upgrade scores, listener segments, latent factors,
recommendations and a daily plays forecast."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models, star
from ..sources import staged

# Plays before this instant train the recommender; later plays are its test period.
RECOMMEND_CUTOFF = datetime(2026, 1, 25, tzinfo=timezone.utc)
# The forecast sees days up to and including this one.
FORECAST_LAST_TRAINING_DAY = date(2026, 1, 24)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per user, trained without the held-out users."""
    return models.churn_scores(staged.staged_events(spark, data_dir))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade probability per initially free user, trained without held-out users."""
    return models.upgrade_scores(staged.staged_events(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means listening segments from standardised activity features."""
    return models.listener_segments(staged.staged_events(spark, data_dir))


def user_song_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback ALS factors of users and songs from play counts."""
    plays = star.songplay_rows(staged.staged_events(spark, data_dir), staged.staged_songs(spark, data_dir))
    return models.user_song_factors(plays)


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed catalogue songs per user, learned from plays before the cutoff."""
    songs = staged.staged_songs(spark, data_dir)
    plays = star.songplay_rows(staged.staged_events(spark, data_dir), songs)
    catalogue = songs.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    cutoff = int(RECOMMEND_CUTOFF.timestamp() * 1000)
    return models.recommend_songs(plays, catalogue, cutoff)


def daily_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays for the seven days after the training period."""
    return models.forecast_daily_plays(staged.staged_events(spark, data_dir), FORECAST_LAST_TRAINING_DAY)
