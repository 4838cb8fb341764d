"""Document quality: histogram gradient-boosted trees over document statistics.

Statistics describe the form of a text (symbols, case, repeated words and lines, word
lengths), never its source, language tag or id. Trees are grown on binned features and
flattened into arrays; scoring walks all texts of a piece down every tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.labelled import held_out, labelled_texts, training_labels
from encore.llm.text_batches import ALNUM, BYTE_CODES, NON_BLANK, Texts, annotate, mix, range_hashes

#: Labelled rows used for fitting at most, drawn by a hash of the id.
FIT_ROWS = 40_000
ACCEPT = 0.7

FEATURES = ["log_bytes", "log_words", "word_length", "long_words", "upper", "digits", "marks", "stops",
            "rare_marks", "pipes", "exclaims", "non_ascii", "blanks", "capital_words", "distinct_words",
            "repeated_neighbours", "top_word", "lines_per_word", "repeated_lines", "longest_word",
            "sentence_repeats", "short_words"]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of n owners, how many distinct hashes it has and how often its commonest occurs."""
    if not len(hashes):
        return np.zeros(n), np.zeros(n)
    keys = np.sort(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
                   | owner.astype(np.uint64) << np.uint64(44))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times = np.diff(np.append(first, len(keys)))
    who = (keys[first] >> np.uint64(44)).astype(np.int64)
    most = np.zeros(n)
    np.maximum.at(most, who, times)
    return np.bincount(who, minlength=n), most


def statistics(texts: Texts) -> np.ndarray:
    """One row of FEATURES per text; an empty text gives zeros."""
    data, n = texts.data, len(texts)
    size = np.diff(texts.bounds)
    words = texts.words(NON_BLANK)
    w = words.counts
    length = words.ends - words.starts
    per_word = lambda flags: np.bincount(words.owner, weights=flags, minlength=n)
    count = lambda *chars: texts.per_text(np.isin(data, np.frombuffer("".join(chars).encode(), dtype=np.uint8)))
    letters = texts.per_text(ALNUM[data])
    hashes = words.hashes
    distinct, most = _distinct(hashes, words.owner, n)
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    parts = {}
    for name, ends in (("lines", b"\n"), ("sentences", b".\n")):
        cut = np.isin(data, np.frombuffer(ends, dtype=np.uint8))
        edges = np.unique(np.concatenate([texts.bounds, np.flatnonzero(cut) + 1]))
        begin, end = edges[:-1], edges[1:]
        long_enough = end - begin > 8
        begin, end = begin[long_enough], end[long_enough]
        owner = np.searchsorted(texts.bounds, begin, side="right") - 1
        kinds, _ = _distinct(range_hashes(BYTE_CODES[data], begin, end), owner, n)
        total = np.bincount(owner, minlength=n)
        parts[name] = (total, _share(total - kinds, total))
    longest = np.zeros(n)
    np.maximum.at(longest, words.owner, length)
    first = data[words.starts] if len(words) else data[:0]
    return np.column_stack([
        np.log1p(size), np.log1p(w), _share(per_word(length), w), _share(per_word(length > 12), w),
        _share(texts.per_text((data >= 65) & (data <= 90)), letters), _share(texts.per_text((data >= 48) & (data <= 57)), size),
        _share(size - letters, size), _share(count(".,"), w), _share(count("#$%&*~^=<>{}[]\\_@"), w), _share(count("|"), w),
        _share(count("!?"), w), _share(texts.per_text(data >= 128), size), _share(count(" \n\t\r"), size),
        _share(per_word((first >= 65) & (first <= 90)), w), _share(distinct, w), _share(per_word(same), w), _share(most, w),
        _share(parts["lines"][0], w), parts["lines"][1], np.log1p(longest), parts["sentences"][1],
        _share(per_word(length <= 3), w)]).astype(np.float32)


@dataclass
class Trees:
    """Boosted regression trees in flat arrays: node i splits ``feature[i]`` at ``cut[i]``; its
    children are ``child[i]`` and ``child[i] + 1``, and a leaf is its own child."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                kids = self.child[node]
                node = np.where(kids == node, node, kids + (x[rows, self.feature[node]] > self.cut[node]))
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Gradient boosting for the logistic loss with splits sought in histograms of binned features.

    One class only, or no rows, gives a constant score (0.5 without rows).
    """
    p = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(p / (1 - p)))
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros(1, int), np.zeros(1), np.zeros(1, int), np.zeros(1), np.zeros(1, int), 0, start)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
    flat = binned + np.arange(x.shape[1]) * bins
    nodes: list[list] = []  # feature, cut, child, value
    roots, total = [], np.full(len(y), start)
    for _ in range(rounds):
        prob = 1 / (1 + np.exp(-total))
        grad, hess = prob - y, np.maximum(prob * (1 - prob), 1e-6)
        roots.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), 0.0])
        level = [(roots[-1], np.arange(len(y)))]
        for d in range(depth + 1):
            below = []
            for node, rows in level:
                g, h = grad[rows].sum(), hess[rows].sum()
                nodes[node][3] = -rate * g / (h + ridge)
                if d == depth or len(rows) < 2 * least:
                    total[rows] += nodes[node][3]
                    continue
                where = flat[rows].ravel()
                repeat = lambda v: np.bincount(where, np.repeat(v[rows], x.shape[1]), x.shape[1] * bins).reshape(-1, bins).cumsum(1)
                gl, hl, nl = repeat(grad), repeat(hess), repeat(np.ones(len(y)))
                gain = gl**2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g**2 / (h + ridge)
                gain[(nl < least) | (len(rows) - nl < least)] = 0
                f, b = np.unravel_index(gain.argmax(), gain.shape)
                if gain[f, b] <= 1e-6 or b >= len(cuts[f]):
                    total[rows] += nodes[node][3]
                    continue
                right = binned[rows, f] > b
                kid = len(nodes)
                nodes += [[0, 0.0, kid, 0.0], [0, 0.0, kid + 1, 0.0]]
                nodes[node][:3] = int(f), float(cuts[f][b]), kid
                below += [(kid, rows[~right]), (kid + 1, rows[right])]
            level = below
    feature, cut, child, value = (np.array(v) for v in zip(*nodes, strict=True))
    return Trees(feature, cut, child, value, np.array(roots), depth, start)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", fit_rows: int = FIT_ROWS) -> Trees:
    """Fit on at most ``fit_rows`` labelled rows, the same ones on every run."""
    rows = annotate(labelled_texts(docs, labels, id_col, text_col, label_col, fit_rows), "_text", lambda t: {"x": list(statistics(t))},
                    "x array<float>", keep=["_id", "_label"])
    table = rows.select("row._id", "row._label", "found.x").toArrow().sort_by([("_id", "ascending")])
    x = np.array(table["x"].to_pylist(), dtype=np.float32).reshape(-1, len(FEATURES))
    return fit_trees(x, table["_label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: Trees, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``found.score``, the probability of good quality (0 to 1).

    A null text is scored as an empty one; every input row gives one output row.
    """
    return annotate(docs, text_col, lambda t: {"score": model.scores(statistics(t))}, "score double", keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learn from labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, training_labels(spark, data_dir))
    scored = score_quality(docs, model, keep=["doc_id"])
    score = F.col("found.score")
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), score.alias("score"),
                         (score >= ACCEPT).cast("int").alias("predicted"))
