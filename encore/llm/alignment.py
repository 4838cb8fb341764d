"""Align the tokens that two tokenizers make of the same text.

Both sides cover the same bytes, so their tokens are aligned by where they end. All texts of
a piece are walked side by side: one numpy vector holds each text's place on either side, a
step links the two current tokens and moves on whichever ends first (or both, which closes
a group), and finished texts drop out. Long texts are walked from several places at once.

A link's weight is the number of documents in the whole corpus that link the same two token
ids. Texts are handled in blocks of a few megabytes. Each block lists its distinct id pairs
once, so a pair that every document holds costs one row per block.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.text_batches import Texts, as_arrow, bound_batches, nested, pieces
from encore.llm.tokens import WORD_PATTERN, Vocabulary, per_worker, read_vocabulary, text_encoder, tokenizer_file
from encore.session import scratch_path

#: Tokens of a text that one entry of the state vector walks.
LANE = 512
PAIRS = 1 << 32


def walk(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of tokens that share a byte, in order, and whether both end there.

    ``a_ends`` and ``b_ends`` hold the end bytes of all tokens of consecutive texts;
    ``a_bounds`` says where each text's tokens begin on the first side.
    """
    lanes = -(-np.diff(a_bounds) // LANE)
    a = np.repeat(a_bounds[:-1], lanes) + LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    stop = np.append(a[1:], len(a_ends))[: len(a)]
    b = np.searchsorted(b_ends, np.append(0, a_ends)[a], side="right")
    # Each link moves a or b or both on by one, so a + b is its place among all links.
    linked, closed = np.full(len(a_ends) + len(b_ends), -1), np.zeros(len(a_ends) + len(b_ends), dtype=bool)
    while len(a):
        x, y = a_ends[a], b_ends[b]
        linked[a + b], closed[a + b] = a, x == y
        a, b = a + (x <= y), b + (y <= x)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    at = np.flatnonzero(linked >= 0)
    return linked[at], at - linked[at], closed[at]


@dataclass
class Aligned:
    """Tokens of several texts, with their links.

    Text i has the token ids a_ids[a_bounds[i]:a_bounds[i + 1]], likewise b, and the links
    from links[i] to links[i + 1]: places ``a`` and ``b`` of both tokens, whether the link
    ``closed`` a group, its ``count`` and whether that is the ``best`` of its first token id.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    links: np.ndarray
    a: np.ndarray
    b: np.ndarray
    closed: np.ndarray
    count: np.ndarray | None = None
    best: np.ndarray | None = None

    @property
    def pairs(self) -> np.ndarray:
        return self.a_ids[self.a].astype(np.int64) * PAIRS + self.b_ids[self.b]


def align(ids: list[np.ndarray], bounds: list[np.ndarray], sizes: list[np.ndarray]) -> Aligned:
    """Align the token ids of several texts, given the number of bytes of each id."""
    linked = walk(*[np.cumsum(size[x]) for x, size in zip(ids, sizes, strict=True)], bounds[0])
    return Aligned(*ids, *bounds, np.searchsorted(linked[0], bounds[0]), *linked)


def packed(ids: np.ndarray, bounds: np.ndarray, kind: np.dtype) -> pa.Array:
    """Each text's ids as bytes, so that they move in the width that the vocabulary needs."""
    offsets = pa.array((bounds * kind.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(ids.astype(kind))])


def unpacked(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=kind).astype(np.int32), np.cumsum([0, *map(len, values)]) // kind.itemsize


def piece_tokens(model) -> list[bytes]:
    """The bytes that each id of a SentencePiece model stands for."""
    pieces_ = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces_)]


def plain_encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, with strings of special tokens as plain text."""
    from tiktoken import Encoding

    ids = [i for i, t in enumerate(vocabulary.tokens) if t is not None and len(t) == 1] + [m[2] for m in vocabulary.merges]
    known = np.array(ids, dtype=np.int32)
    encode = Encoding("plain", pat_str=WORD_PATTERN, mergeable_ranks={vocabulary.tokens[i]: r for r, i in enumerate(ids)}, special_tokens={}).encode_ordinary
    # That library fails on very long runs of white space, which the slower encoder takes.
    long_gap = re.compile(r"\s{10000}").search
    careful = cache(lambda: text_encoder(Vocabulary(vocabulary.tokens, vocabulary.merges, {})))
    return lambda text: careful()(text) if long_gap(text) else known[encode(text)]


def both_tokens(vocabulary: Vocabulary, model: bytes) -> tuple[Callable, Callable, list[bytes], list[bytes]]:
    """Two encoders and the bytes of their ids."""
    from sentencepiece import SentencePieceProcessor

    other = SentencePieceProcessor(model_proto=model)
    return (plain_encoder(vocabulary), lambda text: np.array(other.encode(text), dtype=np.int32),
            [t or b"" for t in vocabulary.tokens], piece_tokens(other))


def token_sizes(encoders: tuple) -> list[np.ndarray]:
    return [np.array([len(t) for t in table]) for table in encoders[2:]]


def token_ids(texts: Texts, encoders: tuple) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and bounds of both sides' tokens of each text with a space before it; empty where a side doesn't give that text back."""
    first, second, first_bytes, second_bytes = encoders
    none = np.zeros(0, dtype=np.int32)
    found = []
    for i in range(len(texts)):
        text = texts.text(i)
        a, b = (first(" " + text.decode()), second(text.decode())) if text else (none, none)
        same = text and all(b"".join(map(table.__getitem__, ids.tolist())) == b" " + text for ids, table in ((a, first_bytes), (b, second_bytes)))
        found.append((a, b) if same else (none, none))
    return tuple(map(list, zip(*[(np.concatenate(side), np.cumsum([0, *map(len, side)])) for side in zip(*found, strict=True)], strict=True)))


def token_arrays(found: Aligned) -> dict:
    """The default answer of ``align_tokens``: ids, groups and weighted links as lists."""
    cuts = found.closed.nonzero()[0]
    text = np.searchsorted(cuts, found.links)
    owner = np.repeat(np.arange(len(found.links) - 1), np.diff(found.links))
    a, b = found.a - found.a_bounds[owner], found.b - found.b_bounds[owner]
    return {"a_ids": nested(found.a_ids, found.a_bounds), "b_ids": nested(found.b_ids, found.b_bounds),
            "a_cuts": nested(a[cuts] + 1, text), "b_cuts": nested(b[cuts] + 1, text),
            "a_links": nested(a, found.links), "b_links": nested(b, found.links),
            "counts": nested(found.count, found.links), "best": nested(found.best, found.links)}


TOKEN_ARRAYS = ("a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, "
                "a_links array<int>, b_links array<int>, counts array<long>, best array<boolean>")


def align_tokens(df: DataFrame, vocabulary: Vocabulary, model: bytes, *, text_col: str = "text", keep: list[str] | None = None,
                 answer: Callable[[Aligned], dict] = token_arrays, fields: str = TOKEN_ARRAYS) -> DataFrame:
    """``row`` (the kept columns, default: all) and ``found``, what ``answer`` makes of the aligned tokens.

    The first side is the byte-level ``vocabulary``, the second a SentencePiece ``model``
    (its file's bytes), which puts a space before the text; the first side gets the same.
    By default ``found`` has the ids of both sides, ``a_cuts`` and ``b_cuts`` (how many
    tokens precede the end of each group), and for each link the places of both tokens,
    the number of documents with that id pair, and whether no other pair of the first id
    is in more. A null or empty text has no tokens, nor has a text that either side
    doesn't reproduce. Repeated rows count as documents of their own.
    """
    spark = df.sparkSession
    bound_batches(spark)
    encoders = per_worker(vocabulary, spark, lambda v: both_tokens(v, model))
    row = F.struct(*[df[c] for c in (df.columns if keep is None else keep)]).alias("row")
    given = df.select(row, df[text_col].cast("string").alias("text"))

    def encode(batches):
        task, block = TaskContext.get().partitionId(), 0
        sizes = token_sizes(encoders())
        kinds = [np.min_scalar_type(len(s)) for s in sizes]
        for batch in batches:
            for at, to, texts in pieces(batch.column(1)):
                ids, bounds = token_ids(texts, encoders())
                linked = align(ids, bounds, sizes)
                # The block's distinct pairs go with its first row.
                owner = np.repeat(np.arange(len(texts)), np.diff(linked.links))
                pairs, place = np.unique(linked.pairs, return_inverse=True)
                docs = np.bincount(np.unique(place * len(texts) + owner) // len(texts), minlength=len(pairs))
                first = np.append(0, np.full(len(texts), len(pairs)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(np.full(len(texts), task * PAIRS + block)),
                     *map(packed, ids, bounds, kinds),
                     nested(pairs, first), nested(docs, first)],
                    names=["row", "block", "a", "b", "pairs", "docs"])
                block += 1

    stored = scratch_path(spark, "aligned-tokens")
    fields_ = T._parse_datatype_string("block long, a binary, b binary, pairs array<long>, docs array<long>").fields
    given.mapInArrow(encode, T.StructType([given.schema["row"], *fields_])).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)

    pairs = encoded.select("block", F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("block", "p.pairs", "p.docs")
    counts = pairs.groupBy("pairs").agg(F.sum("docs").alias("count"))
    # One first id has no more rows here than the second vocabulary has ids.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = counts.select("pairs", "count", (F.col("count") == most).alias("best"))
    weights = pairs.join(counts, "pairs").select(F.col("block").alias("in_block"), "pairs", "count", "best")

    result = T.StructType([given.schema["row"], T.StructField("found", T._parse_datatype_string(fields))])
    kinds = {f.name: f.dataType for f in result["found"].dataType}

    def finish(rows: pa.Table, weights: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_type

        rows = rows.combine_chunks()
        sizes = token_sizes(encoders())
        found = align(*zip(*[unpacked(rows.column(k), np.min_scalar_type(len(s))) for k, s in zip("ab", sizes, strict=True)], strict=True), sizes)
        codes, count, best = (weights.column(k).to_numpy() for k in ("pairs", "count", "best"))
        order = np.argsort(codes)
        place = order[np.searchsorted(codes, found.pairs, sorter=order)]
        found.count, found.best = count[place], best[place].astype(bool)
        values = answer(found)
        columns = [as_arrow(values[k], to_arrow_type(t)) for k, t in kinds.items()]
        return pa.table({"row": rows.column("row"), "found": pa.StructArray.from_arrays(columns, names=list(kinds))})

    return (encoded.select("row", "block", "a", "b").groupBy("block")
            .cogroup(weights.groupBy("in_block")).applyInArrow(finish, result))


def group_texts(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    if not len(found.a):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(found.links), dtype=np.int64)
    a_ends, b_ends = found.a[found.closed] + 1, found.b[found.closed] + 1
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    # Tokens in written order: those of the first side stand after the second side's earlier groups.
    ids = np.empty(len(found.a_ids) + len(found.b_ids), dtype=np.int64)
    ids[np.arange(len(found.a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = found.a_ids
    ids[np.arange(len(found.b_ids)) + np.repeat(a_ends, b_sizes)] = found.b_ids
    numbers = [b"%d," % i for i in range(int(ids.max()) + 1)]
    sizes = np.array([len(n) for n in numbers])
    starts = np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes[ids])
    data = np.frombuffer(b"".join(numbers), dtype=np.uint8)[np.arange(ends[-1]) + np.repeat(starts[ids] - ends + sizes[ids], sizes[ids])]
    data[ends[a_ends + b_ends - b_sizes - 1] - 1] = ord("|")
    data[ends[a_ends + b_ends - 1] - 1] = ord(";")
    return data, np.append(0, ends)[found.a_bounds + found.b_bounds]


def summary(found: Aligned) -> dict:
    """Numbers of tokens, groups and links, and a digest of the groups."""
    data, bounds = group_texts(found)
    digests = [hashlib.sha256(data[a: b - 1]).hexdigest() if b > a else "" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    total = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[found.links])
    return {"n_a": np.diff(found.a_bounds), "n_b": np.diff(found.b_bounds), "n_groups": total(found.closed), "n_links": np.diff(found.links),
            "n_best": total(found.best), "count_sum": total(found.count), "groups_sha256": digests}


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies correspond in each document."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = align_tokens(docs, read_vocabulary(tokenizer_file(folder)), model, keep=["doc_id"], answer=summary, fields=SUMMARY)
    return found.select("row.*", "found.*")
