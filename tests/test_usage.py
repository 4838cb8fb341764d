"""Usage reports on small hand-made events."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from encore.operators import usage

DAY = 86_400_000


def test_a_play_of_absurd_length_goes_on_to_the_last_day(spark):
    rows = [(1, 1, 0, "a", "s", 10**16), (2, 1, 5, "a", "s", 3), (3, 1, DAY, "a", "s", 1)]
    events = (spark.createDataFrame(rows, "userId int, sessionId int, ts long, artist string, song string, length long")
              .select(F.lit("NextSong").alias("page"), "*").withColumn("length", F.col("length").cast("decimal(18,0)")))
    peaks = usage.peak_concurrent_plays(events)
    assert [tuple(r) for r in peaks.orderBy("day").limit(3).collect()] == [
        (datetime.date(1970, 1, 1), 2, 5), (datetime.date(1970, 1, 2), 2, DAY), (datetime.date(1970, 1, 3), 1, 2 * DAY)]
    assert peaks.agg(F.max("day")).first()[0] == datetime.date(9999, 12, 31)
