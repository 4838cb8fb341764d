"""Token alignment against a plain comparison of byte ranges."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest

from encore.llm import alignment, tokens

TEXTS = ["Hello world, naïve café!", "Hello world, naïve café!", "漢字かな交じり文 \U0001f600\n\n  tabs\t", "<s> and <|endoftext|> are plain here",
         "a ▁ mark that one side reads as a space", None, "", " ", "unbelievably counterintuitive tokenisation " * 90]


@pytest.fixture(scope="module")
def tools():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    vocabulary = tokens.read_vocabulary(tokens.tokenizer_file())
    return vocabulary, model, alignment.both_tokens(vocabulary, model)


def ranges(ids, table):
    return list(pairwise([0, *accumulate(len(table[i]) for i in ids)]))


def plain_links(text, encoders):
    """Ids of both sides and all pairs of places whose byte ranges overlap."""
    first, second, a_bytes, b_bytes = encoders
    a, b = (first(" " + text).tolist(), second(text).tolist()) if text else ([], [])
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in ((a, a_bytes), (b, b_bytes)) if text):
        return [], [], [], []
    x, y = ranges(a, a_bytes), ranges(b, b_bytes)
    links = [(i, j) for i in range(len(x)) for j in range(len(y)) if x[i][0] < y[j][1] and y[j][0] < x[i][1]]
    return a, b, links, [(i + 1, j + 1) for i, j in links if x[i][1] == y[j][1]]


def test_links_and_weights_equal_a_plain_comparison(spark, tools):
    vocabulary, model, encoders = tools
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "id long, text string, found int").repartition(3)
    want = {i: plain_links(t, encoders) for i, t in enumerate(TEXTS)}
    count = Counter(p for a, b, links, _ in want.values() for p in {(a[i], b[j]) for i, j in links})
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    found = alignment.align_tokens(df, vocabulary, model).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        a, b, links, cuts = want[r.row.id]
        f = r.found
        assert (f.a_ids, f.b_ids, list(zip(f.a_links, f.b_links)), list(zip(f.a_cuts, f.b_cuts))) == (a, b, links, cuts)
        pairs = [(a[i], b[j]) for i, j in links]
        assert f.counts == [count[p] for p in pairs] and f.best == [count[p] == best[p[0]] for p in pairs]
    assert not want[4][0] and want[8][0]
    assert alignment.align_tokens(df.limit(0), vocabulary, model).count() == 0


def test_groups_are_written_in_order():
    # Two texts of 4 and 2 bytes: tokens 7 (1 byte), 8 (3) and 9 (2) against 5 (1), 6 (1), 4 (2) and 3 (2).
    a, b, closed = alignment.walk(np.array([1, 4, 6]), np.array([1, 2, 4, 6]), np.array([0, 2, 3]))
    found = alignment.Aligned(np.array([7, 8, 9]), np.array([5, 6, 4, 3]), np.array([0, 2, 3]), np.array([0, 3, 4]), np.searchsorted(a, [0, 2, 3]), a, b, closed)
    data, bounds = alignment.group_texts(found)
    assert [data[x: y - 1].tobytes() for x, y in pairwise(bounds)] == [b"7|5;8|6,4", b"9|3"]
