"""Whitening against numpy's own covariance, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import whitening


def answer(df, most=None):
    vectors = whitening.distinct_vectors(df, "v")
    model = whitening.fit_whitening(vectors)
    return model, whitening.whiten(df, model, whitening.scaled(df["v"]), most).collect(), whitening.identity_error(vectors, model, most or 99)


def test_whitened_rows_equal_numpy(spark):
    x = np.random.default_rng(3).integers(-900, 900, (300, 5)) @ np.diag([5, 3, 2, 1, 1])
    rows = [(i, (v / 256).tolist()) for i, v in enumerate(x)] + [(0, (x[0] / 256).tolist())] * 50
    model, found, error = answer(spark.createDataFrame(rows, "id long, v array<double>").repartition(7))
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(np.unique(x, axis=0)) and len(found) == len(rows) and error < 1e-12
    want = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(variances[::-1]))
    for r in found:
        assert np.allclose(np.abs(r.whitened), want[r.row.id], atol=1e-9)
        assert int(r.deviation) == int(((model.n * x[r.row.id] - np.array(model.sums)) ** 2).sum())


def test_cross_products_are_exact_for_any_size():
    for largest in (1, 300, 1 << 31, 1 << 47):
        x = np.random.default_rng(5).integers(-largest, largest, (130, 3), endpoint=True)
        y = np.column_stack([x, np.ones(130, dtype=int)]).astype(object)
        assert (whitening.cross_products(x) == y.T @ y).all()


def test_unusable_vectors_and_columns_without_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, []), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [math.inf, 1.0]), (None, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "whitened long, v array<double>")
    model, found, error = answer(df)
    assert model.n == 2 and error == 0
    assert sorted((str(r.row.whitened), abs(r.whitened[0]), r.whitened[1]) for r in found) == [("1", 1, None), ("2", 1, None), ("None", 1, None)]
    single = df.where("whitened = 1")
    assert answer(single)[1][0].whitened == [None, None] and answer(single)[2] is None
    assert answer(df.limit(0))[1:] == ([], None)
    huge = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "id long, v array<double>")
    assert len(answer(huge)[1]) == 2


def test_mixed_lengths_are_refused(spark):
    with pytest.raises(Exception, match="different lengths"):
        answer(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>").withColumn("id", F.lit(1)))
