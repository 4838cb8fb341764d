"""Nearest neighbours against brute force, with unusable and repeated vectors."""

from __future__ import annotations

import numpy as np

from encore.llm.neighbours import nearest


def test_recall_and_exact_scores(spark):
    x = np.random.default_rng(3).normal(size=(1500, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = nearest(vectors, vectors.where("vec_id % 50 = 0"), shard_rows=400).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = set(np.argsort(-cosine)[:5].tolist())
        mine = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and np.allclose([r.score for r in mine], [cosine[r.vec_id] for r in mine])
        found += len(best & {r.vec_id for r in mine})
    assert found / 150 >= 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [1.0, 1.0]), (6, []), *((i, [2.0, 0.0]) for i in range(10, 40))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id < 9")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(10, 15)] + [(5, i) for i in (0, 10, 11, 12, 13)]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.1]), *[(5, [1.0, 0.0])] * 9, (7, [1.0, 0.0]), (8, [1.0, 1.0]), (9, [0.0, 1.0]), *[(10, [-1.0, 0.5])] * 3, (11, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id in (0, 5)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, i, v) for i, v in enumerate((5, 7, 8, 9, 10), 1)] + [(5, i, v) for i, v in enumerate((7, 0, 8, 9, 10), 1)]
