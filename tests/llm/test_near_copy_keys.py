"""Index keys of near copies: linked sets always share one."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from encore.llm.near_copies import BUCKET_BITS, index_keys


@pytest.mark.parametrize("percent", [30, 50, 60, 66, 67, 75, 80, 90])
@pytest.mark.parametrize("rare", [0, 2, 7])
def test_linked_sets_share_a_key(percent, rare):
    shingles = np.arange(1, 8, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    counts = np.full(1 << BUCKET_BITS, 100)
    counts[1: rare + 1] = 1
    sets = [set(c) for n in range(1, 8) for c in combinations(range(7), n)]
    keys = [set(index_keys(shingles[sorted(s)], counts, 10, percent).tolist()) for s in sets]
    for (a, of_a), (b, of_b) in combinations(zip(sets, keys, strict=True), 2):
        if 100 * len(a & b) >= percent * len(a | b):
            assert of_a & of_b, (a, b)
