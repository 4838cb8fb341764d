"""Benchmark decontamination: find benchmark passages inside documents.

An item is cut into windows of ``window`` consecutive words (an item with fewer words is
one window). A window occurs in a text only if all its shingles do, so it is looked up
by its rarest one alone, rarity being counted over all documents. A hit gives the only
place where the window can stand; it must fit between the text's first and last word,
and then every word is compared.

Items are collected in blocks of bounded size, and each block is one more step over the
same rows. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_batches import Texts, Words, annotate, mix, nested, pieces

#: Bytes of benchmark text that one step looks for; this much is sent to every task.
BLOCK_BYTES = 8 << 20
SHINGLE = 3


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words (also across texts; the caller checks bounds)."""
    out = hashes[: max(len(hashes) - size + 1, 0)]
    for i in range(1, size):
        out = mix(out) + hashes[i: len(hashes) - size + 1 + i]
    return mix(out + np.uint64(size))


@dataclass
class Windows:
    """Windows of a block of items: words[start:start + length], and the item of each."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray

    def shingles(self, i_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, offset, hash) of every shingle of the windows whose shingles have this size."""
        which = np.flatnonzero(np.minimum(self.length, SHINGLE) == i_size)
        count = self.length[which] - i_size + 1
        window = np.repeat(which, count)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return window, offset, rolled(self.words, i_size)[self.start[window] + offset]


def cut_windows(texts: pa.Array, window: int) -> Windows:
    words, start, length, item, done = [], [], [], [], 0
    for at, _, piece in pieces(texts):
        w = piece.words()
        for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:], strict=True)):
            if b > a:
                s = np.arange(a, max(b - window, a) + 1)
                start.append(s + done)
                length.append(np.full(len(s), min(window, b - a)))
                item.append(np.full(len(s), at + i))
        words.append(w.hashes)
        done += len(w)
    join = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)])
    return Windows(join(words, np.uint64), join(start, np.int64), join(length, np.int64), join(item, np.int64))


def count_shingles(docs: DataFrame, text_col: str, known: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each known shingle occurs in all texts; ``known``: sorted hashes by size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros(len(v) + 1, dtype=np.int64) for k, v in known.items()}
        for batch in batches:
            for _, _, texts in pieces(batch.column(0)):
                hashes = texts.words().hashes
                for size, keys in known.items():
                    found = rolled(hashes, size)
                    at = np.searchsorted(keys, found)
                    at[keys[np.minimum(at, len(keys) - 1)] != found] = len(keys)
                    totals[size] += np.bincount(at, minlength=len(keys) + 1)
        for size, n in totals.items():
            used = np.flatnonzero(n[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), size)), pa.array(used), pa.array(n[used])],
                                             names=["size", "at", "n"])

    rows = (docs.select(docs[text_col].cast("string")).mapInArrow(count, "size long, at long, n long")
            .groupBy("size", "at").agg(F.sum("n").alias("n")).toArrow())
    size, at, n = (rows[c].to_numpy() for c in ("size", "at", "n"))
    totals = {k: np.zeros(len(v), dtype=np.int64) for k, v in known.items()}
    for k, total in totals.items():
        total[at[size == k]] = n[size == k]
    return totals


@dataclass
class Index:
    """Each window's rarest shingle: sorted ``keys`` by size, with window and offset."""

    windows: Windows
    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every place where a window stands in a text."""
        places, found = [], []
        for size, (keys, window, offset) in self.keys.items():
            here = rolled(words.hashes, size)
            lo, hi = np.searchsorted(keys, here), np.searchsorted(keys, here, side="right")
            at = np.flatnonzero(hi > lo)
            many = (hi - lo)[at]
            entry = np.repeat(lo[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
            places.append(np.repeat(at, many) - offset[entry])
            found.append(window[entry])
        place, window = np.concatenate(places), np.concatenate(found)
        length = self.windows.length[window]
        text = np.searchsorted(words.bounds, np.clip(place, 0, len(words)), side="right") - 1
        fits = (place >= 0) & (place + length <= words.bounds[np.minimum(text + 1, len(words.bounds) - 1)])
        place, window, length = place[fits], window[fits], length[fits]
        for i in range(int(length.max(initial=0))):
            same = (i >= length) | (words.hashes[np.minimum(place + i, len(words) - 1)]
                                    == self.windows.words[np.minimum(self.windows.start[window] + i, len(self.windows.words) - 1)])
            place, window, length = place[same], window[same], length[same]
        return place, window


def build_keys(windows: Windows, docs: DataFrame, text_col: str) -> dict:
    """The keys of an Index: for each window its shingle that is rarest in all texts."""
    sizes = [k for k in range(1, SHINGLE + 1) if (np.minimum(windows.length, SHINGLE) == k).any()]
    if not sizes:
        return {}
    parts = {k: windows.shingles(k) for k in sizes}
    known = {k: np.unique(h) for k, (_, _, h) in parts.items()}
    times = count_shingles(docs, text_col, known)
    keys = {}
    for k, (window, offset, h) in parts.items():
        rank = np.lexsort((h, times[k][np.searchsorted(known[k], h)], window))
        first = rank[np.concatenate([[True], np.diff(window[rank]) > 0])]
        order = first[np.argsort(h[first], kind="stable")]
        keys[k] = h[order], window[order], offset[order]
    return keys


def find_items(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 13, keep: list[str] | None = None,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row`` (the kept columns of each document) and ``found``: n_words, hit (the numbers of
    the words inside any occurrence of a window, from 0) and items (the ids found, distinct).

    Null texts have no words; items without words are never found. An item without an id
    still marks words but isn't listed.
    """
    keep = docs.columns if keep is None else keep
    spark = docs.sparkSession
    items = items.select(items[item_id].alias("id"), items[item_text].cast("string").alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    kind = items.schema["id"].dataType.simpleString()
    state = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs[text_col].cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<int>)").alias("hit"),
                        F.expr(f"cast(array() as array<{kind}>)").alias("items"))
    for block in range(max(blocks, 1)):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(max(blocks, 1))) == block).toArrow()
        windows = cut_windows(part["text"].combine_chunks() if len(part) else pa.array([], pa.string()), window)
        ids = part["id"].combine_chunks() if len(part) else None
        keys = build_keys(windows, docs, text_col)
        # Plain arrays, since broadcast values must load without this package.
        sent = spark.sparkContext.broadcast((windows.words, windows.start, windows.length, windows.item, keys, ids))

        def find(texts: Texts, sent=sent) -> dict:
            *parts, keys, ids = sent.value
            lookup = Index(Windows(*parts), keys)
            words = texts.words()
            n = len(texts)
            if not keys or not len(words):
                return {"n": words.counts, "hit": [[]] * n, "items": [[]] * n}
            place, found = lookup.occurrences(words)
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edge, place, 1)
            np.add.at(edge, place + lookup.windows.length[found], -1)
            hit = np.flatnonzero(np.cumsum(edge)[:-1])
            owner = words.owner[hit]
            pairs = np.unique(np.column_stack([words.owner[place], lookup.windows.item[found]]), axis=0)
            cuts = np.arange(n + 1)
            item_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], cuts).astype(np.int32)),
                                                  ids.take(pa.array(pairs[:, 1])))
            return {"n": words.counts, "hit": nested(hit - words.bounds[owner], np.searchsorted(owner, cuts)),
                    "items": item_lists}

        more = [c for c in state.columns if c != "text" or block + 1 < blocks]
        done = annotate(state, "text", find, f"n long, hit array<int>, items array<{kind}>", keep=more)
        state = done.select("row.row", *(["row.text"] if "text" in more else []), F.col("found.n").alias("n_words"),
                            F.array_union("row.hit", "found.hit").alias("hit"),
                            F.array_union("row.items", F.array_compact("found.items")).alias("items"))
    return state.select("row", F.struct("n_words", "hit", "items").alias("found"))


def contaminated(found: str = "found"):
    """A text is contaminated if a twentieth of its words or more stand in benchmark windows."""
    hits = F.size(f"{found}.hit")
    return (hits > 0) & (20 * hits >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return find_items(docs, items, **options).where(~contaminated()).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    names = F.array_sort(F.col("found.items").cast("array<string>"))
    return found.select("row.doc_id", "found.n_words", F.size("found.hit").cast("long").alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
