"""Pairs of intervals that overlap, found by time bins.

An interval lies in at most two bins of a width no smaller than its own length. It is held
in the bins of that width and looked up in those of all larger widths, so a pair meets in
the bins of the longer one. An interval makes a few rows, however long it lasts, and those of
one busy key are spread over its bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bin widths as powers of two: from 35 minutes in milliseconds, each eight times the last.
WIDTHS = list(range(21, 64, 3))


def _bin(time: str) -> Column:
    return F.expr(f"shiftright({time}, _width)")


def overlapping_pairs(spans: DataFrame, key: str, item: str, start: str, end: str) -> DataFrame:
    """Each pair of different items of one key that share a point in time, once.

    ``spans`` has one row per key and item, lasting from ``start`` to ``end``, both included.
    Returns key, first and second item (the smaller first), and the shared ``start`` and ``end``."""
    rows = spans.select(F.col(key).alias("_key"), F.col(item).alias("_item"), F.col(start).alias("_start"), F.col(end).alias("_end"))
    fitting = F.filter(F.array(*map(F.lit, WIDTHS)), lambda w: F.expr("_end - _start") < F.pow(F.lit(2.0), w))
    wide = rows.withColumn("_fitting", fitting)

    def binned(widths: Column, side: str) -> DataFrame:
        by_width = wide.select(F.explode(widths).alias("_width"), F.size("_fitting").alias("_rest"), "_key", "_item", "_start", "_end")
        found = by_width.withColumn("_bin", F.explode(F.array_distinct(F.array(_bin("_start"), _bin("_end")))))
        return found.select("_key", "_width", "_bin", *[F.col(c).alias(side + c) for c in ("_item", "_start", "_end", "_rest")])

    pairs = binned(F.slice("_fitting", 1, 1), "a").join(binned(F.col("_fitting"), "b"), ["_key", "_width", "_bin"])
    shared = pairs.withColumn("_start", F.greatest("a_start", "b_start")).withColumn("_end", F.least("a_end", "b_end"))
    # Intervals of the same width meet from both sides, and any two may meet in two bins.
    once = (F.col("a_rest") != F.col("b_rest")) | (F.col("a_item") < F.col("b_item"))
    return shared.where((F.col("_start") <= F.col("_end")) & (F.col("_bin") == _bin("_start")) & once & (F.col("a_item") != F.col("b_item"))).select(
        F.col("_key").alias(key), F.least("a_item", "b_item").alias("first"), F.greatest("a_item", "b_item").alias("second"),
        F.col("_start").alias("start"), F.col("_end").alias("end"))
