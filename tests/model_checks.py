"""Held-out quality measures of the model queries, shared by the tests."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from encore.operators import models


def auc(pairs) -> float | None:
    """Area under the ROC curve of (score, label) pairs; None without both labels."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def popularity_hit_rate(plays, catalogue, cutoff_ms, k=10):
    train = plays.where(F.col("start_time") < cutoff_ms)
    test = plays.where(F.col("start_time") >= cutoff_ms)
    return models.hit_rate(models.popularity_recommendations(train, catalogue, k), test)


def forecast_mapes(events, forecast, last_training_day):
    daily = {r.day: r.plays for r in models.daily_plays(events).collect()}
    history = [daily.get(last_training_day - timedelta(days=i), 0.0) for i in range(28)]
    base = float(np.mean(history))
    got = {r.day: r.forecast_plays for r in forecast.collect()}
    actual = [(d, daily[d]) for d in got if daily.get(d)]
    mape = float(np.mean([abs(a - got[d]) / a for d, a in actual]))
    base_mape = float(np.mean([abs(a - base) / a for d, a in actual]))
    return mape, base_mape


def kmeans_fixed_point(features, segments) -> bool:
    cols = ["x1", "x2", "x3", "x4", "x5"]
    joined = features.join(segments, "user_id").toPandas()
    means = joined.groupby("segment")[cols].mean()
    x = joined[cols].to_numpy()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [list(means.index).index(s) for s in joined["segment"]]]
    return bool(np.all(own <= d.min(axis=1) + 1e-9))
