"""Toxicity: cumulative-link ordinal regression over sparse word features.

Severity grades are 0 (not toxic), 1 (toxic) and 2 (severely toxic). One weight vector is
shared by all thresholds: P(grade > k) = logistic(w x - t_k). A text's score is its
expected grade, scaled to 0..1.

Labels say only whether a text is toxic, so grades 1 and 2 of the training texts are told
apart by how much of a toxic text consists of words typical of toxic texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.labelled import held_out, labelled_texts, training_labels
from encore.llm.text_batches import Texts, annotate, nested

#: Labelled rows used for fitting at most.
FIT_ROWS = 40_000


@dataclass
class OrdinalModel:
    """Sorted word hashes, their weights, and one rising threshold per step between grades.

    ``cut`` is the chance from which a text counts as toxic.
    """

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    cut: float = 0.5

    def above(self, x: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and threshold k, from the rows' weighted sums."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - x[:, None], -50, 50)))


def word_rates(texts: Texts, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, index in ``known``, log rate) of each known word that a text holds."""
    words = texts.words()
    if not len(known) or not len(words):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(0)
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    hit = known[at] == words.hashes
    cells, times = np.unique(words.owner[hit] * len(known) + at[hit], return_counts=True)
    owner = cells // len(known)
    return owner, cells % len(known), np.log1p(200 * times / words.counts[owner])


@dataclass
class Rates:
    """A sparse matrix of texts by words: one entry (text, word, log rate) per known word that a text holds."""

    text: np.ndarray
    word: np.ndarray
    rate: np.ndarray
    texts: int
    words: int

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """Each text's sum of its rates, weighted by word."""
        return np.bincount(self.text, self.rate * weights[self.word], self.texts)

    def per_word(self, weights: np.ndarray) -> np.ndarray:
        """Each word's sum of its rates, weighted by text."""
        return np.bincount(self.word, self.rate * weights[self.text], self.words)


def fit_ordinal(x: Rates, grade: np.ndarray, steps: int = 600, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent with momentum (Adam) on the cumulative-link likelihood."""
    k = 2
    w, start = np.zeros(x.words), np.array([np.mean(grade > i) for i in range(k)]).clip(1e-4, 1 - 1e-4)
    t = -np.log(start / (1 - start))
    p = np.concatenate([w, [t[0], np.log(max(t[1] - t[0], 1e-2))]])
    m, v = np.zeros_like(p), np.zeros_like(p)
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for i in range(1, steps + 1):
        z, t0, gap = x.per_text(p[:-2]), p[-2], np.exp(p[-1])
        a, b = logistic(z - t0), logistic(z - t0 - gap)  # P(grade > 0), P(grade > 1)
        chance = np.select([grade == 0, grade == 1], [1 - a, a - b], b).clip(1e-12)
        da = np.select([grade == 0, grade == 1], [-1.0, 1.0], 0.0) * a * (1 - a) / chance
        db = np.select([grade == 0, grade == 1], [0.0, -1.0], 1.0) * b * (1 - b) / chance
        n = len(grade)
        g = -np.concatenate([x.per_word(da + db), [-(da + db).sum(), -gap * db.sum()]]) / n
        g[:-2] += ridge * p[:-2]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
        p -= 0.05 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.999**i)) + 1e-8)
    return p[:-2], np.array([p[-2], p[-2] + np.exp(p[-1])])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Choose all words that clearly tell toxic texts apart, then fit on them.

    Equal texts count once when words are chosen, as copies are no further evidence; they
    are toxic if any of them is labelled so.
    Without toxic or without harmless examples, every text scores the share of toxic labels.
    """
    sample = labelled_texts(docs, labels, id_col, text_col, label_col, fit_rows)

    def vocabulary(texts: Texts) -> dict:
        words = texts.words()
        kinds = [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        return {"words": nested(np.concatenate([*kinds, np.zeros(0, np.uint64)]).view(np.int64),
                                np.concatenate([[0], np.cumsum([len(k) for k in kinds])]))}

    toxic = F.col("row._label") > 0
    distinct = sample.groupBy("_text").agg(F.max("_label").alias("_label"))
    found = annotate(distinct, "_text", vocabulary, "words array<long>", keep=["_label"])
    yes, no = distinct.agg(F.count_if(F.col("_label") > 0), F.count_if(F.col("_label") <= 0)).first()
    share = (yes + 0.5) / (yes + no + 1)
    if not yes or not no:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.full(2, -np.log(share / (1 - share))))
    per_word = (found.select(F.explode("found.words").alias("word"), toxic.alias("toxic")).groupBy("word")
                .agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")).where("a + b >= 5"))
    odds = F.log((F.col("a") + 0.5) / (yes + 1)) - F.log((F.col("b") + 0.5) / (no + 1))
    surprise = odds / F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    telling = per_word.select("word", surprise.alias("z")).where("abs(z) > 3").toArrow()
    known = telling["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, typical = known[order], telling["z"].to_numpy()[order] > 0

    def features(texts: Texts) -> dict:
        owner, word, rate = word_rates(texts, known)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        return {"word": nested(word, bounds), "rate": nested(rate, bounds)}

    rows = (annotate(sample, "_text", features, "word array<int>, rate array<float>", keep=["_id", "_label"])
            .select("row.*", "found.*").toArrow().sort_by([("_id", "ascending")]))
    held = rows["word"].combine_chunks()
    x = Rates(np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy()), held.flatten().to_numpy().astype(np.int64),
              rows["rate"].combine_chunks().flatten().to_numpy().astype(np.float64), len(rows), len(known))
    label = rows["_label"].to_numpy() > 0
    weight = x.per_text(typical)
    severe = weight > np.median(weight[label & (weight > 0)]) if (label & (weight > 0)).any() else label & False
    weights, thresholds = fit_ordinal(x, label.astype(int) + (label & severe))
    model = OrdinalModel(known, weights, thresholds)
    # The cut with the best F1 on the training rows.
    chance = model.above(x.per_text(weights))[:, 0]
    order = np.argsort(-chance)
    f1 = 2 * np.cumsum(label[order]) / (np.arange(1, len(label) + 1) + label.sum())
    f1[:-1][chance[order][:-1] == chance[order][1:]] = 0  # equal chances stay together
    best = int(f1.argmax())
    after = chance[order][min(best + 1, len(order) - 1)]
    model.cut = float((chance[order][best] + after) / 2)
    return model


def score_toxicity(docs: DataFrame, model: OrdinalModel, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``found``: score (expected grade over the highest grade),
    chance (of any toxicity) and grade (the likeliest).

    A null or empty text holds no toxic words and scores like any text without them.
    """

    def find(texts: Texts) -> dict:
        owner, word, rate = word_rates(texts, model.words)
        above = model.above(np.bincount(owner, weights=rate * model.weights[word], minlength=len(texts)))
        chances = np.column_stack([1 - above[:, 0], above[:, 0] - above[:, 1], above[:, 1]])
        return {"score": above.mean(axis=1), "chance": above[:, 0], "grade": chances.argmax(axis=1)}

    return annotate(docs, text_col, find, "score double, chance double, grade int", keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document; learn from labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "found.score",
                         (F.col("found.chance") >= model.cut).cast("int").alias("predicted"),
                         F.col("found.grade").alias("grade"))
