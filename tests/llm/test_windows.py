"""Repeated word windows against a plain search over all windows."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from encore.llm import windows


def plain_answer(rows, size):
    """Kept words by row, for rows with distinct ids."""
    seen, kept = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at: at + size])
            gone |= set(range(at, at + size)) if window in seen else set()
            seen.add(window)
        kept[i] = " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)
    return kept


def test_kept_words_equal_a_plain_search(spark):
    words = [f"w{i * i % 97}" for i in range(400)]
    rows = [(i, " ".join(words[i * 7 % 50: i * 7 % 50 + i]) + "\t own\n " + "é " * (i % 9)) for i in range(80)]
    rows += [(None, " ".join(words[:30])), (-5, None), (-4, ""), (-3, " \n "), (900, "a " * 50), (901, " ".join(words * 40)), (902, " ".join(words * 40).upper())]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("kept", F.lit(1)).repartition(5)
    for size in (4, 20):
        found = windows.remove_repeated_windows(df, id_col="id", size=size).collect()
        assert {r.row.id: (r.kept, r.n_words, r.n_removed) for r in found} == plain_answer(rows, size)


def test_repeated_rows_take_nothing_from_each_other(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (1, "x " + text), (2, text)]
    found = windows.remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.row.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 30, 0), (1, 30, 0), (1, 31, 30), (2, 30, 30)]
    empty = windows.remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0


def test_the_sketch_never_counts_too_low():
    values = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    sketch = windows.Sketch(12)  # far too small, so most cells are shared
    for part in np.array_split(np.concatenate([values, values[:700]]), 9):
        sketch.add(part)
    assert sketch.repeated(values[:700]).all()
    roomy = windows.Sketch(22)
    roomy.add(np.concatenate([values, values[:700]]))
    assert roomy.repeated(values[:700]).all() and roomy.repeated(values[700:]).mean() < 0.01
