"""Approximate answers from mergeable sketches, and reproducible sampling.

HyperLogLog sketches (``hll_sketch_agg``) are built per group and merged with
``hll_union_agg``, so a coarser total never rescans the rows. Quantiles come from
KLL sketches, heavy hitters from a frequent-items sketch (``approx_top_k``). All are
aggregate functions with partial aggregation, so each is one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal

# HyperLogLog precision: 2^12 registers give about 1.6% relative standard error, 2^14
# about 0.8%. Small counts are kept exactly by the sketch's list and set modes.
HLL_LG_K = 12
HLL_LG_K_DAILY = 14


def approx_listeners_per_song(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per song (HyperLogLog; exact for small counts)."""
    return (plays.groupBy("song_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("listeners_estimate")))


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC day, plus a NULL-day row for the whole span that
    merges the daily sketches instead of rescanning the events."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    # A few sketches (one per day) of 2^14 registers each: 5% is over six standard errors.
    daily = rows.groupBy(cal.utc_date("ts").alias("day")).agg(F.hll_sketch_agg("userId", HLL_LG_K_DAILY).alias("_s"))
    span = daily.agg(F.hll_union_agg("_s").alias("_s")).select(F.lit(None).cast("date").alias("day"), "_s")
    return daily.unionByName(span).select("day", F.hll_sketch_estimate("_s").alias("users_estimate"))


def approx_quantiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of a BIGINT column from one KLL sketch; each answer is a value that
    occurs in the data, within the sketch's rank error."""
    # k = 2000 keeps the normalised rank error near 0.2%.
    sketch = values.agg(F.kll_sketch_agg_bigint(F.col(column).cast("bigint"), 2000).alias("_k"))
    return sketch.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("quantile"),
                 F.kll_sketch_get_quantile_bigint("_k", F.lit(q)).alias(column)) for q in quantiles])).alias("r")
    ).select("r.*")


def heavy_hitters(plays: DataFrame, key: str, min_share: float = 0.01, max_items: int = 1000,
                  tracked: int = 10000) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with approximate counts, from one
    frequent-items sketch of ``tracked`` counters (count error about 3.5 / tracked of all
    rows). ``max_items`` must exceed 1 / min_share."""
    sk = plays.agg(F.call_function("approx_top_k", F.col(key), F.lit(max_items), F.lit(tracked)).alias("_top"),
                   F.count(F.lit(1)).alias("_n"))
    items = sk.select("_n", F.explode("_top").alias("t"))
    return (items.select(F.col("t.item").alias(key), F.col("t.count").cast("bigint").alias("plays_estimate"), "_n")
            .where(F.col("plays_estimate") >= F.lit(min_share) * F.col("_n"))
            .drop("_n"))


def stratified_sample(df: DataFrame, strata: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded
    hash of the whole row, so the sample does not depend on partitioning or row order
    and every stratum is sampled at the same rate."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    return df.where(u < fraction)
