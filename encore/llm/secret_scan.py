"""Secret scans: known formats, and random strings told from identifiers by Markov models.

Passwords and tokens given a value, access-key ids and long hexadecimal strings are found
by their format. Any other long run of key characters is judged by two character models,
one of random strings and one of ordinary words: the mean log-likelihood ratio of its
character pairs decides. All steps are DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.spans import apart_from, count_kind, digest, find_spans, in_order, no_spans, written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: What may be a secret in no known format.
LOOSE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

KEY_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Texts from which example words are taken, at most.
SAMPLE_TEXTS = 2_000


def pair_counts(words: DataFrame) -> DataFrame:
    """Counts n of neighbouring characters (a, b) in the column ``word``, per ``random``."""
    letters = words.select("random", F.split("word", "").alias("c"))
    pairs = letters.select("random", F.explode(F.arrays_zip(
        F.expr("slice(c, 1, size(c) - 1)").alias("a"), F.expr("slice(c, 2, size(c) - 1)").alias("b"))).alias("p"))
    return pairs.groupBy("random", "p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))


def labelled_words(docs: DataFrame, text_col: str, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Example words labelled ``random`` or not.

    Ordinary ones are words of a bounded sample of texts. Random ones are made from them by
    a cryptographic hash, written in base64 or hexadecimal, so their label is certain.
    """
    texts = docs.select(docs[text_col].cast("string").alias("t")).where("t is not null").withColumn("h", F.xxhash64("t"))
    # Only hashes are ranked; the texts up to the last one chosen stay where they are.
    last = texts.select("h").distinct().orderBy("h").limit(sample_texts).agg(F.max("h")).first()[0]
    sample = texts.where(F.col("h") <= F.lit(last).cast("long"))
    words = (sample.select(F.explode(F.regexp_extract_all("t", F.lit("[A-Za-z_-]{3,}"), F.lit(0))).alias("word")).distinct())
    hashed = F.sha2(F.col("word").cast("binary"), 256)
    return (words.select("word", F.lit(False).alias("random"))
            .union(words.select(F.base64(F.unhex(hashed)), F.lit(True)))
            .union(words.select(F.substring(hashed, 1, 40), F.lit(True))))


def fit_ratios(docs: DataFrame, text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of KEY_LETTERS, row by row.

    An empty table gives ratios of zero.
    """
    k = len(KEY_LETTERS)
    seen = {label: [[0] * k for _ in range(k)] for label in (False, True)}
    for random, a, b, n in pair_counts(labelled_words(docs, text_col, sample_texts)).collect():  # k * k * 2 rows at most
        if a and b and a in KEY_LETTERS and b in KEY_LETTERS:
            seen[random][KEY_LETTERS.index(a)][KEY_LETTERS.index(b)] += n

    def chances(pairs: list[list[int]]) -> list[float]:
        """P(next letter | letter), drawn towards P(next letter) where a letter was seen seldom."""
        total = sum(map(sum, pairs))
        single = [(sum(column) + 0.5) / (total + 0.5 * k) for column in zip(*pairs, strict=True)]
        return [(n + 10 * p) / (sum(row) + 10) for row in pairs for n, p in zip(row, single, strict=True)]

    return [math.log(r / o) for r, o in zip(chances(seen[True]), chances(seen[False]), strict=True)]


def randomness(word: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of a word of KEY_LETTERS."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    k = len(KEY_LETTERS)

    def step(s: Column, c: Column) -> Column:
        at = F.instr(F.lit(KEY_LETTERS), c)
        gain = F.when((s["last"] > 0) & (at > 0), F.get(table, (s["last"] - 1) * k + at - 1)).otherwise(0.0)
        return F.struct(at.alias("last"), (s["sum"] + gain).alias("sum"), (s["n"] + 1).alias("n"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"), F.lit(0).alias("n"))
    return F.aggregate(F.split(word, ""), start, step, lambda s: s["sum"] / F.greatest(s["n"] - 1, F.lit(1)))


def find_secrets(docs: DataFrame, *, text_col: str = "text", keep: list[str] | None = None, least: float = 1.0,
                 sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``row`` (the kept columns), ``known`` (spans in a known format) and ``spans`` (all).

    ``least`` is the mean log-likelihood ratio from which a string counts as random. Null
    and empty texts have no spans.
    """
    ratios = fit_ratios(docs, text_col, sample_texts)
    keep = docs.columns if keep is None else keep
    text = F.col("text")
    given = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    known = given.select("*", in_order(
        find_spans(text, ASSIGN, "assign", 0, group=2, keep=lambda v: F.length(v) >= 8),
        find_spans(text, ACCESS, "access", 1, near=text.contains("AKIA")),
        find_spans(text, HEX, "hex", 2)).alias("known"))
    loose = known.select("row", "known", find_spans(text, LOOSE, "random", 3).alias("loose"))
    more = F.filter(apart_from(F.col("loose"), F.col("known")), lambda s: randomness(s["value"], ratios) >= least)
    return loose.select("row", "known", F.when(F.size("loose") > 0, more).otherwise(no_spans()).alias("more")).select(
        "row", "known", in_order(F.col("known"), F.col("more")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    known = F.col("known")
    return found.select("row.doc_id", *[count_kind(known, k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        digest(written(known)).alias("base_sha256"), written(F.col("spans")).alias("spans"))
