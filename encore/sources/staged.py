"""Readers of the stored input tables in a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

# The stored tables this project reads, with their declared schemas where they have one.
INPUT_SCHEMAS = {
    "event_lines": schemas.EVENT_LINES_SCHEMA,
    "song_docs": schemas.SONG_DOCS_SCHEMA,
    "staged_events": schemas.STAGING_EVENTS.schema,
    "staged_songs": schemas.STAGING_SONGS.schema,
    "prior_songplays": schemas.SONGPLAYS.schema,
    "prior_users": schemas.USERS.schema,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, so nothing is inferred."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_events")


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_songs")


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_lines")


def song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "song_docs")


def prior_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prior_songplays")


def prior_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prior_users")
