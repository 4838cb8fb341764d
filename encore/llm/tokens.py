"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The encoder works from left to right. At each place it takes the longest vocabulary token
(found for all places of a word in one Aho-Corasick pass) that may follow the token
before it, and steps back where no token fits. Two tokens may be neighbours if merging
by rank would leave the border between them alone; these answers are kept in a table.
The outcome equals merging by rank, in time linear in the length of the text.

The decoder copies token bytes through a table of offsets.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.text_batches import Texts, annotate, nested

#: How a text is cut into words before merging: contractions, letters, numbers and marks,
#: each with a blank before it, and white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Words, and pairs of neighbours, that a worker remembers at most before it drops the older half, and the longest word remembered.
REMEMBERED, REMEMBERED_LENGTH = 1 << 18, 40
#: Later than the rank of any merge.
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Bytes of each token by id (None where unused), merges in rank order, special tokens by text."""

    tokens: list[bytes | None]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file (JSON) that has no normaliser and no added blank."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    cut = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
    letters, ids = byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    tokens: list[bytes | None] = [None] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    if len({m[2] for m in merges}) < len(merges):
        raise ValueError(f"{path} forms one token by several merges")
    return Vocabulary(tokens, merges, special)


class Encoder(dict):
    """Word to token ids (the bytes of int32 values), worked out at first use. Words are texts of one word pattern match.

    Several workers share a machine, so what one remembers is bounded. When half of the
    bound is new, the half before it goes; words in use come back from it without being worked out again.
    """

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        super().__init__()
        single = {t: i for i, t in enumerate(vocabulary.tokens) if t is not None and len(t) == 1}
        made = [m[2] for m in vocabulary.merges]
        usable = {vocabulary.tokens[i].decode("latin-1"): i for i in [*single.values(), *made]}
        self.length = {i: len(t) for t, i in usable.items()}
        self.longest = ahocorasick.Automaton()
        for t, i in usable.items():
            self.longest.add_word(t, i)
        self.longest.make_automaton()
        # The next shorter token that a token begins with.
        self.shorter = {i: next((usable[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in usable), None) for t, i in usable.items()}
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(vocabulary.merges)}
        self.parts = dict.fromkeys(single.values(), (None, None, -1)) | {c: (a, b, r) for r, (a, b, c) in enumerate(vocabulary.merges)}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.older: dict[str, bytes] = {}

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging by rank, leftmost first, leaves the border between a and b alone."""
        x, y, x_until, y_until = a, b, NEVER, NEVER
        (_, x_part, x_from), (y_part, _, y_from) = self.parts[x], self.parts[y]
        apart = True
        while True:  # over all pairs that touch at some rank, the last one first
            rank = self.rank.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank != NEVER:
                apart = False
                break
            if x_from == y_from == -1:
                break
            if x_from > y_from:
                x, x_until = x_part, min(x_until, x_from)
                _, x_part, x_from = self.parts[x]
            else:
                y, y_until = y_part, min(y_until, y_from)
                y_part, _, y_from = self.parts[y]
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        self.neighbours[a, b] = apart
        return apart

    def encode(self, word: str) -> list[int]:
        data = word.encode().decode("latin-1")
        size = len(data)
        best = [0] * size
        length, shorter, neighbours = self.length, self.shorter, self.neighbours
        for end, token in self.longest.iter(data):
            start = end + 1 - length[token]
            if not best[start] or length[best[start]] < length[token]:
                best[start] = token
        closed = bytearray(size + 1)
        out: list[int] = []
        at, token = 0, best[0]
        while True:
            end = at + length[token]
            if not closed[end]:
                fits = not out or neighbours.get((out[-1], token))
                if fits is None:
                    fits = self.may_follow(out[-1], token)
            else:
                fits = False
            if fits:
                out.append(token)
                if end == size:
                    return out
                at, token = end, best[end]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                closed[at] = 1
                token = out.pop()
                at -= length[token]

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("i", self.encode(word)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def text_encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; special tokens in the text are recognised."""
    import regex

    words = regex.compile(WORD_PATTERN).findall
    encoder = Encoder(vocabulary)
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None

    def plain(text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(encoder.__getitem__, words(text))), dtype=np.int32)

    def encode(text: str) -> np.ndarray:
        if special is None or not special.search(text):
            return plain(text)
        return np.concatenate([np.array([vocabulary.special[p]], dtype=np.int32) if i % 2 else plain(p)
                               for i, p in enumerate(special.split(text))])

    return encode


def per_worker(vocabulary: Vocabulary, spark: SparkSession, build: Callable) -> Callable:
    """``build(vocabulary)``, called once in each Python worker; the vocabulary file has a fixed size.

    What is built stays in the broadcast value's last element, which later tasks find again.
    """
    sent = spark.sparkContext.broadcast((vocabulary.tokens, vocabulary.merges, vocabulary.special, []))

    def get():
        *parts, built = sent.value
        if not built:
            built.append(build(Vocabulary(*parts)))
        return built[0]

    return get


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``found.ids``, the token ids of the whole text.

    A null or empty text has no tokens.
    """
    encoder = per_worker(vocabulary, docs.sparkSession, text_encoder)

    def find(texts: Texts) -> dict:
        encode = encoder()
        ids = [encode(texts.text(i).decode()) for i in range(len(texts))]
        return {"ids": nested(np.concatenate([*ids, np.zeros(0, np.int32)]), np.concatenate([[0], np.cumsum([len(x) for x in ids])]))}

    return annotate(docs, text_col, find, "ids array<int>", keep)


def decode_ids(ids: pa.Array, blob: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of lists of token ids; ids outside the vocabulary are skipped, broken UTF-8 is marked."""
    bounds, flat = ids.offsets.to_numpy(), ids.flatten().fill_null(-1).to_numpy()
    flat = np.where((flat >= 0) & (flat < len(offsets) - 1), flat, len(offsets) - 1)
    size = np.append(np.diff(offsets), 0)[flat]
    ends = np.concatenate([[0], np.cumsum(size)])
    start = np.append(offsets[:-1], 0)[flat]
    data = blob[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    cuts = ends[bounds - bounds[0]]
    try:
        raw = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        return raw.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.string())


def decode_texts(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """All columns of ``rows`` in ``row``, and ``text`` decoded from the column of token ids.

    A null list gives an empty text.
    """

    def table(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        tokens = [t or b"" for t in vocabulary.tokens]
        return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    offsets = per_worker(Vocabulary(vocabulary.tokens, [], {}), rows.sparkSession, table)
    given = rows.select(F.struct("*").alias("row"))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                row = batch.column(0).slice(at, 256)
                lists = pc.struct_field(row, ids).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([row, decode_ids(lists, *offsets())], names=["row", "text"])

    return given.mapInArrow(run, T.StructType([given.schema["row"], T.StructField("text", T.StringType())]))


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests stand for ids and text."""
    vocabulary = read_vocabulary(tokenizer or tokenizer_file())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = encode_texts(docs, vocabulary, keep=["doc_id"]).select("row.doc_id", "found.ids")
    decoded = decode_texts(encoded, vocabulary)
    return decoded.select("row.doc_id", F.size("row.ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("row.ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
