"""Minimal keys against a check of every column combination."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from encore.operators import row_keys
from encore.operators.row_keys import minimal_keys
from encore.plans import analysis
from helpers import duck


def _by_trying_all(rows, columns):
    rows, keys = set(rows), []
    for size in range(len(columns) + 1):
        for some in combinations(range(len(columns)), size):
            if not any(set(k) <= set(some) for k in keys) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                keys.append(some)
    return sorted([columns[i] for i in k] for k in keys)


@pytest.mark.parametrize("n", [0, 1, 2, 12, 60])
def test_keys_equal_all_combinations_tried(spark, n):
    rng = random.Random(n)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice(["a", "A", "a ", None]), rng.choice([None, 0.5, 1.5, 2.5]), rng.randrange(n), rng.randrange(3)) for _ in range(n)]
    rows += rows[: n // 3]
    found = minimal_keys(spark.createDataFrame(rows, "a int, b string, c double, d int, e int"))
    assert found == _by_trying_all(rows, ["a", "b", "c", "d", "e"])


def test_keys_of_the_stored_catalogue(spark, data_root):
    folder = f"{data_root}/odd"
    stored = duck(folder).sql("SELECT * FROM staged_songs")
    columns = stored.columns
    found = [r.key_columns for r in analysis.staging_row_keys(spark, folder).where("table_name = 'staged_songs'").collect()]
    assert sorted(k.split(",") if k else [] for k in found) == _by_trying_all(stored.fetchall(), columns)


def test_only_rows_alike_in_shared_columns_are_grouped_by_every_candidate(spark, monkeypatch):
    rows = [(i, i % 7, i % 5, i % 3) for i in range(2000)] + [(i, i % 7 + 1, i % 5 + 1, i % 3) for i in range(0, 2000, 100)]
    grouped, differences = [], row_keys._differences

    def counted(some, candidates):
        candidates = list(candidates)
        grouped.append(some.count() * len(candidates))
        return differences(some, candidates)

    monkeypatch.setattr(row_keys, "_differences", counted)
    monkeypatch.setattr(row_keys, "FIRST_LOOK_ROWS", 100)
    found = minimal_keys(spark.createDataFrame(rows, "a int, b int, c int, d int"))
    assert found == _by_trying_all(rows, ["a", "b", "c", "d"])
    assert sum(grouped) < 2 * len(rows)
