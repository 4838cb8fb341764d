"""The play fact stored so that one user's plays, or one day's, lie in few of its files.

Users are cut into strips of about equally many plays, and each strip is cut by time. With n
files, a user or a day needs about the square root of n of them. A strip that holds a very
busy user gets more cuts by time, so files stay of one size. The value ranges of each file are
stored beside the plays; ``read_plays`` opens only files whose ranges fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..session import scratch_path
from .star_tables import build_songplays

LEAST_FILES = 100
PLAYS_PER_FILE = 4_000_000


def store_plays(plays: DataFrame, path: str, *, plays_per_file: int = PLAYS_PER_FILE) -> DataFrame:
    """Write ``plays`` to ``path``/plays and the value ranges of its files to ``path``/files; returns the latter.

    ``plays`` is read three times, so give it as a stored table."""
    files = max(LEAST_FILES, math.ceil(plays.count() / plays_per_file))
    strips = round(math.sqrt(files))
    shares = [i / strips for i in range(1, strips)]
    cuts = sorted(set(plays.agg(F.percentile_approx("user_id", shares, 100 * strips)).first()[0] or []))
    strip = F.size(F.filter(F.lit(cuts).cast("array<int>"), lambda cut: cut < F.col("user_id")))
    (plays.withColumn("user_strip", strip)
     .repartitionByRange(files, "user_strip", "start_time", "user_id", "songplay_id")
     .write.partitionBy("user_strip").parquet(f"{path}/plays"))
    stored = plays.sparkSession.read.schema(schemas.SONGPLAYS.schema).parquet(f"{path}/plays")
    ranges = stored.groupBy(F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0).alias("file")).agg(
        F.count(F.lit(1)).alias("plays"), F.min("user_id").alias("first_user_id"), F.max("user_id").alias("last_user_id"),
        F.min("start_time").alias("first_start_time"), F.max("start_time").alias("last_start_time"))
    # One row per file passes through this window, never the plays.
    numbered = ranges.select(F.row_number().over(Window.orderBy("file")).alias("file_no"), "*")
    numbered.write.parquet(f"{path}/files")
    return plays.sparkSession.read.parquet(f"{path}/files")


def read_plays(spark: SparkSession, path: str, *, user_id: int | None = None,
               first_time: int | None = None, last_time: int | None = None) -> DataFrame:
    """Stored plays of one user, of a time range (epoch ms, both ends included), or both."""
    files, wanted = spark.read.parquet(f"{path}/files"), F.lit(True)
    if user_id is not None:
        files = files.where(F.lit(user_id).between(F.col("first_user_id"), F.col("last_user_id")))
        wanted &= F.col("user_id") == user_id
    if first_time is not None:
        files = files.where(F.col("last_start_time") >= first_time)
        wanted &= F.col("start_time") >= first_time
    if last_time is not None:
        files = files.where(F.col("first_start_time") <= last_time)
        wanted &= F.col("start_time") <= last_time
    names = [f"{path}/plays/{row.file}" for row in files.select("file").collect()]
    if not names:
        return spark.createDataFrame([], schemas.SONGPLAYS.schema)
    return spark.read.schema(schemas.SONGPLAYS.schema).parquet(*names).where(wanted)


def songplays_by_user_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the play fact clustered by user and time, and list the value ranges of its files."""
    built, path = scratch_path(spark, "songplays"), scratch_path(spark, "clustered-songplays")
    build_songplays(spark, data_dir).write.parquet(built)
    return store_plays(spark.read.parquet(built), path).drop("file")
