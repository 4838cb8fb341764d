"""Overlapping sessions and as-of values against reference SQL and plain loops."""

from __future__ import annotations

import random

import pytest

from encore.operators import intervals
from encore.plans import analysis
from helpers import assert_same, duck


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_both_queries_equal_reference_sql(spark, data_root, data):
    folder = f"{data_root}/{data}"
    assert_same(analysis.overlapping_sessions(spark, folder), duck(folder), analysis.OVERLAPPING_SESSIONS_SQL)
    assert_same(analysis.plays_with_user_at_play_time(spark, folder), duck(folder), analysis.PLAYS_WITH_USER_AT_PLAY_TIME_SQL)


def test_intervals_of_all_lengths_equal_a_nested_loop(spark):
    rng = random.Random(4)
    spans = [(k % 3, k, a, a + rng.choice([0, 1, 10 ** 6, 10 ** 7, 10 ** 9, 10 ** 12])) for k in range(300) for a in [rng.randrange(-10 ** 10, 10 ** 11)]]
    spans += [(9, 1, 0, 1 << 21), (9, 2, 1 << 21, 1 << 22), (9, 3, -5, -1), (9, 4, -(1 << 60), 1 << 60)]
    found = intervals.overlapping_pairs(spark.createDataFrame(spans, "k int, i int, a long, b long"), "k", "i", "a", "b").collect()
    want = [(k, i, j, max(a, c), min(b, d)) for k, i, a, b in spans for m, j, c, d in spans if k == m and i < j and max(a, c) <= min(b, d)]
    assert sorted(map(tuple, found)) == sorted(want)
