"""Approximate and learned queries, checked the way their purpose states: error bounds
against exact answers, and held-out quality against simple baselines."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import model_checks as mc
from encore.operators import models, sketches, star
from encore.plans import analysis
from encore.plans import models as model_queries
from encore.sources import staged


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def plays(spark, d):
    return star.songplay_rows(staged.staged_events(spark, d), staged.staged_songs(spark, d)).cache()


def test_listeners_per_song_within_error(spark, d, plays):
    exact = {r.song_id: r.n for r in plays.groupBy("song_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.song_id: r.listeners_estimate for r in analysis.approx_listeners_per_song(spark, d).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[s] - n) / n for s, n in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(est[s] == 1 for s, n in exact.items() if n == 1)


def test_daily_listeners_within_error(spark, d):
    ev = staged.staged_events(spark, d).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    from encore.functions import calendar as cal
    exact = {r.day: r.n for r in ev.groupBy(cal.utc_date("ts").alias("day")).agg(F.count_distinct("userId").alias("n")).collect()}
    exact[None] = ev.select("userId").distinct().count()
    est = {r.day: r.users_estimate for r in analysis.approx_daily_listeners(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())


def test_heavy_hitters_thresholds(spark, d, plays):
    n = plays.count()
    exact = {r.song_id: r.c for r in plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.song_id: r.plays_estimate for r in analysis.heavy_hitter_songs(spark, d).collect()}
    assert all(s in got for s, c in exact.items() if c >= 0.01 * n)
    assert all(exact[s] >= 0.005 * n for s in got)
    assert all(abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def test_sample_is_reproducible_and_stratified(spark, d, plays):
    a = sketches.stratified_sample(plays, "level", 0.1, 42)
    b = sketches.stratified_sample(plays.repartition(3), "level", 0.1, 42)
    rows_a = Counter(tuple(r) for r in a.collect())
    assert rows_a == Counter(tuple(r) for r in b.select(*a.columns).collect())
    assert max(rows_a.values()) == 1
    sizes = Counter(r.level for r in plays.collect())
    got = Counter(r[2] for r in rows_a)
    for level, n in sizes.items():
        assert abs(got.get(level, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_forecast_beats_mean_baseline(spark, d):
    fc = model_queries.daily_plays_forecast(spark, d)
    rows = fc.collect()
    assert len(rows) == 7 and all(r.forecast_plays >= 0 for r in rows)
    mape, base = mc.forecast_mapes(staged.staged_events(spark, d), fc, model_queries.FORECAST_LAST_TRAINING_DAY)
    assert mape <= 1.1 * base


def test_recommendations_beat_popularity(spark, d, plays):
    cut = int(model_queries.RECOMMEND_CUTOFF.timestamp() * 1000)
    recs = model_queries.recommend_songs(spark, d).cache()
    train = plays.where(F.col("start_time") < cut)
    played = {(r.user_id, r.song_id) for r in train.select("user_id", "song_id").distinct().collect()}
    rows = recs.collect()
    assert not any((r.user_id, r.song_id) in played for r in rows)
    per_user = Counter(r.user_id for r in rows)
    assert set(per_user.values()) == {10}
    assert len({(r.user_id, r.song_id) for r in rows}) == len(rows)
    test = plays.where(F.col("start_time") >= cut)
    catalogue = staged.staged_songs(spark, d).where(F.col("song_id").isNotNull()).select("song_id").distinct()
    assert models.hit_rate(recs, test) >= mc.popularity_hit_rate(plays, catalogue, cut)


def test_segments_are_a_kmeans_fixed_point(spark, d):
    seg = model_queries.listener_segments(spark, d)
    assert sorted(r.segment for r in seg.select("segment").distinct().collect()) == [0, 1, 2, 3, 4]
    assert mc.kmeans_fixed_point(models.segment_features(staged.staged_events(spark, d)), seg)


@pytest.mark.parametrize("chunk", [10_000, 3])
def test_popularity_recommendations_brute_force(spark, d, plays, chunk):
    cut = int(model_queries.RECOMMEND_CUTOFF.timestamp() * 1000)
    train = plays.where(F.col("start_time") < cut)
    catalogue = staged.staged_songs(spark, d).where(F.col("song_id").isNotNull()).select("song_id").distinct()
    cat = {r.song_id for r in catalogue.collect()}
    rows = train.select("user_id", "song_id").collect()
    counts = Counter(r.song_id for r in rows if r.song_id in cat)
    order = sorted(counts, key=lambda s: (-counts[s], s))
    played = {}
    for r in rows:
        played.setdefault(r.user_id, set()).add(r.song_id)
    want = {(u, i + 1): s for u, ps in played.items()
            for i, s in enumerate([s for s in order if s not in ps][:10])}
    got = {(r.user_id, r.rank): r.song_id
           for r in models.popularity_recommendations(train, catalogue, 10, rank_chunk=chunk).collect()}
    assert got == want


def test_als_recommendations_are_unplayed_and_complete(spark, d, plays):
    cut = int(model_queries.RECOMMEND_CUTOFF.timestamp() * 1000)
    train = plays.where(F.col("start_time") < cut)
    catalogue = staged.staged_songs(spark, d).where(F.col("song_id").isNotNull()).select("song_id").distinct()
    played = {(r.user_id, r.song_id) for r in train.select("user_id", "song_id").distinct().collect()}
    known = {r.song_id for r in catalogue.collect()}
    per_user = Counter(u for u, song in played if song in known)
    for blend, recs in models.als_recommendations(train, catalogue, 10, blends=(0.0, 1.0)).items():
        rows = recs.collect()
        assert not any((r.user_id, r.song_id) in played for r in rows)
        assert len({(r.user_id, r.song_id) for r in rows}) == len({(r.user_id, r.rank) for r in rows}) == len(rows)
        got = Counter(r.user_id for r in rows)
        for user, m in per_user.items():
            assert got[user] == min(10, len(known) - m), (blend, user)


def test_short_factor_lists_are_filled_by_popular_songs(spark):
    plays = spark.createDataFrame([(u, s, 1) for u, songs in {1: "ab", 2: "bc", 3: "abc"}.items() for s in songs], "user_id int, song_id string, start_time long")
    catalogue = spark.createDataFrame([(s,) for s in "abcdefg"], "song_id string")
    recs = models.als_recommendations(plays, catalogue, 4, rank=2)[0.0].collect()
    assert {u: [r.song_id for r in sorted(recs, key=lambda r: r.rank) if r.user_id == u] for u in (1, 2, 3)} == {
        1: ["c", "d", "e", "f"], 2: ["a", "d", "e", "f"], 3: ["d", "e", "f", "g"]}


def test_features_are_computed_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(n):
        made.add(1)
        return float(n % 4)

    users = spark.range(1, 41).select(F.col("id").cast("int").alias("user_id"), (F.col("id") % 2).cast("double").alias("label"), counted("id").alias("x"))
    assert models._fit_and_score(users, "label", "p").count() == 40
    assert made.value == 40


def test_recommendations_read_the_plays_once(spark):
    made, day = spark.sparkContext.accumulator(0), models.DAY_MS

    @F.udf("long")
    def counted(n):
        made.add(1)
        return n

    rows = [(u, f"s{(u * 3 + i) % 15:02}", (i + 1) * day) for u in range(1, 9) for i in range(10 if u % 2 else 4)]
    plays = spark.createDataFrame(rows, "user_id int, song_id string, t long").withColumn("start_time", counted("t")).drop("t")
    catalogue = spark.createDataFrame([(f"s{i:02}",) for i in range(15)], "song_id string")
    recs = models.recommend_songs(plays, catalogue, 12 * day, k=3).collect()
    assert Counter(r.user_id for r in recs) == {u: 3 for u in range(1, 9)}
    assert not {(r.user_id, r.song_id) for r in recs} & {(u, s) for u, s, _ in rows}
    assert made.value <= 2 * len(rows)
