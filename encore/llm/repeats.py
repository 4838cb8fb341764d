"""Repeated passages: a distributed sort of suffixes finds byte strings seen in earlier documents.

A byte is removed if a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Documents are dealt to shards of bounded size, and only
packed arrays travel between them:

1. Every string of ``length`` bytes holds an anchor, its 16-byte gram with the smallest
   hash. Equal strings have equal anchors at equal offsets, so suffixes need sorting at
   anchors alone, about one byte in eighteen. Shards exchange 32 bits per anchor to learn
   which grams other documents share; all others are done.
2. For shared anchors, each shard sorts the suffixes with what stands before them, drops
   repeats and writes them front-coded: the length of the prefix shared with the previous
   suffix, then the rest.
3. Runs are merged by a loser tree that knows how much each suffix shares with the last one
   written. It only reads on behind that, and it yields the shared prefixes of the merged
   order, from which all equal strings around an anchor follow.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_batches import BYTE_CODES, Texts, bound_batches, mix, pieces, powers

LENGTH = 50
GRAM = 16
SHARD_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max


def find_anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, gram hash) of every anchor: the grams that are smallest in some string."""
    n = len(texts.data)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[texts.data] * up[:n], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: n + 1 - GRAM])
    # The place in the lower half breaks ties to the left and is what remains at the end.
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, have = length - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    whole = np.zeros(n + 1, dtype=np.int32)  # where a string may start without crossing texts
    starts, ends = texts.bounds[:-1], texts.bounds[1:] - length + 1
    fits = ends > starts
    np.add.at(whole, starts[fits], 1)
    np.add.at(whole, ends[fits], -1)
    places = (least[np.cumsum(whole)[: len(least)] > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = places[np.concatenate([[True], places[1:] != places[:-1]])] if len(places) else places
    # Anchors have small hashes. Mixed once more, they spread evenly over the parts.
    return places, mix(grams[places])


@dataclass
class Shard:
    """The texts of one shard with their ids, and their anchors."""

    data: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    length: int
    parts: int

    @classmethod
    def of(cls, table: pa.Table, length: int, parts: int) -> Shard:
        texts = table["text"].combine_chunks().cast(pa.large_binary()).fill_null(b"")
        sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]) if len(texts) else np.zeros(0, np.int64)
        data = np.concatenate([*(t.data for _, _, t in pieces(texts)), np.zeros(0, np.uint8)])
        return cls(data, np.concatenate([[0], np.cumsum(sizes)]), table["id"].fill_null(NO_ID).to_numpy(), length, parts)

    @cached_property
    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, part, key) by part and key; a part and a 32-bit key stand for the gram."""
        places, grams, at = [], [], 0
        while at < len(self.bounds) - 1:
            to = max(at + 1, int(np.searchsorted(self.bounds, self.bounds[at] + (1 << 19), side="right")) - 1)
            a, b = self.bounds[at], self.bounds[to]
            p, g = find_anchors(Texts(self.data[a:b], self.bounds[at: to + 1] - a), self.length)
            places.append(p + a)
            grams.append(g)
            at = to
        place, gram = np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*grams, np.zeros(0, np.uint64)])
        part = ((gram >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)
        order = np.argsort(part << np.uint64(32) | gram & np.uint64(0xFFFFFFFF), kind="stable")
        return place[order], part[order].astype(np.int64), gram[order].astype(np.uint32)

    def owner(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, place, side="right") - 1

    @cached_property
    def kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct gram begins among the anchors, and whether several ids here have it."""
        place, part, key = self.anchors
        if not len(place):
            return np.zeros(0, np.int64), np.zeros(0, bool)
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (key[1:] != key[:-1])]))
        ids = self.ids[self.owner(place)]
        return first, np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)

    def suffixes(self, shared: np.ndarray) -> Suffixes:
        """Sorted distinct surroundings of the anchors whose gram is shared."""
        first, _ = self.kinds
        place, part, _ = self.anchors
        take = np.repeat(shared, np.diff(np.append(first, len(place))))
        place, part = place[take], part[take]
        owner = self.owner(place)
        before, ahead = self.length - GRAM, self.length
        left = np.minimum(place - self.bounds[owner], before)
        right = np.minimum(self.bounds[owner + 1] - place, ahead)
        rows = np.zeros((len(place), 2 + ahead + 1 + before + 1), dtype=np.uint8)
        rows[:, 0], rows[:, 1] = part >> 8, part & 255
        for i in range(ahead):
            rows[:, 2 + i] = np.where(i < right, self.data[np.minimum(place + i, len(self.data) - 1)], 0)
        for i in range(before):
            rows[:, 3 + ahead + i] = np.where(i < left, self.data[np.maximum(place - 1 - i, 0)], 0)
        rows[:, 2 + ahead], rows[:, -1] = right, left
        flat = np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()
        order = np.argsort(flat.view(f"S{rows.shape[1]}"), kind="stable") if len(flat) else np.zeros(0, np.int64)
        rows = rows[order]
        new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]) if len(rows) else np.zeros(0, bool)
        kind = np.empty(len(order), dtype=np.int64)
        kind[order] = np.cumsum(new) - 1
        ids = self.ids[owner]
        start = np.flatnonzero(new)
        return Suffixes(place, ids, left, right, kind, rows[new][:, 2:], np.minimum.reduceat(ids[order], start) if len(start) else ids,
                        part[order][new])


@dataclass
class Suffixes:
    """Anchors (place, id, bytes before and ahead, row of its surroundings) and the distinct rows."""

    place: np.ndarray
    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kind: np.ndarray
    rows: np.ndarray
    first_id: np.ndarray
    part: np.ndarray


def front_code(rows: np.ndarray) -> tuple[bytes, bytes]:
    """For sorted rows: how much each shares with the one before, and the rest of each."""
    same = np.zeros(len(rows), dtype=np.uint8)
    if len(rows) > 1:
        same[1:] = (rows[1:] != rows[:-1]).argmax(axis=1)
    return same.tobytes(), rows[np.arange(rows.shape[1]) >= same[:, None]].tobytes()


def decode_run(same: bytes, rest: bytes, width: int) -> tuple[list[int], list[bytes]]:
    shared, rows, at, last = list(same), [], 0, b""
    for s in shared:
        last = last[:s] + rest[at: at + width - s]
        at += width - s
        rows.append(last)
    return shared, rows


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs: (run, shared prefix with the row before) for each row in order.

    A loser tree in which every waiting row carries the length of the prefix it shares with
    the last winner. The longer one is smaller; only rows that share equally much are
    compared, from that length on.
    """
    k = 1 << max(len(runs) - 1, 0).bit_length()
    rows = [r for _, r in runs] + [[]] * (k - len(runs))
    shares = [s for s, _ in runs] + [[]] * (k - len(runs))
    at = [0] * k
    shared = [0 if r else -1 for r in rows]  # -1: the run is at its end
    head = [r[0] if r else b"" for r in rows]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared prefix becomes the one with the winner."""
        s, t = shared[a], shared[b]
        if s != t:
            return (a, b) if s > t else (b, a)
        if s < 0:
            return a, b
        x, y = head[a][s:], head[b][s:]
        if x == y:
            shared[b] = s + len(y)
            return a, b
        if x > y:
            a, b, x, y = b, a, y, x
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        shared[b] = s + len(x) - (differ.bit_length() + 7) // 8
        return a, b

    losers = [0] * k
    level = list(range(k))
    size = k
    while size > 1:
        size //= 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(size)]
        losers[size: 2 * size] = [g[1] for g in games]
        level = [g[0] for g in games]
    winner, order, prefix = level[0], [], []
    while shared[winner] >= 0:
        order.append(winner)
        prefix.append(shared[winner])
        at[winner] += 1
        if at[winner] < len(rows[winner]):
            head[winner], shared[winner] = rows[winner][at[winner]], shares[winner][at[winner]]
        else:
            shared[winner] = -1
        node = (winner + k) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return np.array(order, dtype=np.int64), np.array(prefix, dtype=np.int64)


def seen_earlier(rows: np.ndarray, prefix: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For merged rows: bit o is set if the string that starts o bytes before the anchor also
    starts in a document with an id smaller than the row's."""
    right, left = rows[:, length].astype(np.int64), rows[:, -1].astype(np.int64)
    bits, before = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.uint64)
    for o in range(length - GRAM + 1):
        if o:
            before = mix(before + BYTE_CODES[rows[:, length + o]])
        fits = np.flatnonzero((right >= length - o) & (left >= o))
        if len(fits):
            group = np.cumsum(prefix < length - o).astype(np.uint64)
            key = mix(mix(group[fits]) + before[fits])
            _, which = np.unique(key, return_inverse=True)
            least = np.full(which.max() + 1, NO_ID)
            np.minimum.at(least, which, ids[fits])
            bits[fits] |= (least[which] < ids[fits]).astype(np.int64) << o
    return bits


def mark_removed(shard: Shard, found: Suffixes, earlier: np.ndarray) -> np.ndarray:
    """Whether each byte of the shard goes. ``earlier``: the bits of each distinct row's smallest id."""
    edge = np.zeros(len(shard.data) + 1, dtype=np.int64)
    later = found.ids > found.first_id[found.kind]
    bits = earlier[found.kind]
    for o in range(shard.length - GRAM + 1):
        fits = (found.left >= o) & (found.right >= shard.length - o)
        start = found.place[fits & (later | (bits >> o & 1 > 0))] - o
        np.add.at(edge, start, 1)
        np.add.at(edge, start + shard.length, -1)
    return np.cumsum(edge)[:-1] > 0


def _packed(shard: int, columns: dict[str, list]) -> pa.Table:
    n = len(columns["part"])
    return pa.table({"shard": pa.array([shard] * n, pa.int32()), "part": pa.array(columns["part"], pa.int32()),
                     **{k: pa.array(columns.get(k, [b""] * n), pa.binary()) for k in ("a", "b", "c")}})


PACKED = "shard int, part int, a binary, b binary, c binary"


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per input row: id, n_bytes, removed (array of start and end byte) and kept (binary).

    Texts are compared as UTF-8 bytes, all on the input as given; null is empty. Rows of one
    id never remove each other's bytes. A row without an id counts as the last one.
    ``length`` is 17 to 78 bytes. Ids are integers.
    """
    if not GRAM < length <= GRAM + 62:
        raise ValueError("length must be from 17 to 78")
    bound_batches(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(docs[text_col].cast("string")))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    parts = min(shards, 1 << 16)
    text = docs[text_col].cast("string")
    dealt = docs.select(docs[id_col].cast("long").alias("id"), text.alias("text"),
                        F.pmod(F.xxhash64(docs[id_col], text), F.lit(shards)).cast("int").alias("shard"))
    width = length + 1 + length - GRAM + 1

    def send_grams(table: pa.Table) -> pa.Table:
        shard = Shard.of(table, length, parts)
        first, several = shard.kinds
        _, part, key = shard.anchors
        part, key = part[first], key[first]
        cuts = np.searchsorted(part, np.arange(parts + 1))
        rows = [(p, key[a:b].tobytes(), np.packbits(several[a:b]).tobytes()) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return _packed(table["shard"][0].as_py(), dict(zip(("part", "a", "b"), map(list, zip(*rows, strict=True)), strict=True)) if rows else {"part": []})

    def find_shared(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(a, dtype=np.uint32) for a in table["a"].to_pylist()]
        several = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=len(k)) for b, k in zip(table["b"].to_pylist(), keys, strict=True)]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        shared = np.bincount(which, weights=1 + np.concatenate(several))[which] > 1
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"shard": table["shard"], "part": table["part"], "a": pa.array([np.packbits(s).tobytes() for s in np.split(shared, cuts)], pa.binary()),
                         "b": pa.array([b""] * len(keys), pa.binary()), "c": pa.array([b"shared"] * len(keys), pa.binary())})

    def read(table: pa.Table, replies: pa.Table) -> tuple[Shard, Suffixes, dict]:
        shard = Shard.of(table, length, parts)
        replies = sorted(zip(replies["c"].to_pylist(), replies["part"].to_pylist(), replies["a"].to_pylist(), strict=True))
        first, _ = shard.kinds
        part = shard.anchors[1][first]
        shared = [np.unpackbits(np.frombuffer(a, dtype=np.uint8), count=int((np.searchsorted(part, p + 1) - np.searchsorted(part, p)))).astype(bool)
                  for c, p, a in replies if c == b"shared"]
        return shard, shard.suffixes(np.concatenate([*shared, np.zeros(0, bool)])), {p: a for c, p, a in replies if c == b"earlier"}

    def send_suffixes(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return _packed(0, {"part": []})
        _, found, _ = read(table, replies)
        out: dict[str, list] = {"part": [], "a": [], "b": [], "c": []}
        cuts = np.searchsorted(found.part, np.arange(parts + 1))
        for p in np.unique(found.part):
            a, b = cuts[p], cuts[p + 1]
            same, rest = front_code(found.rows[a:b])
            for name, value in zip(out, (p, same, rest, found.first_id[a:b].tobytes()), strict=True):
                out[name].append(value)
        return _packed(table["shard"][0].as_py(), out)

    def merge(table: pa.Table) -> pa.Table:
        runs = [decode_run(a, b, width) for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True)]
        ids = [np.frombuffer(c, dtype=np.int64) for c in table["c"].to_pylist()]
        order, prefix = merge_runs(runs)
        starts = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
        by_run = np.argsort(order, kind="stable")  # merged places of run 0's rows, then run 1's, ...
        rows = np.frombuffer(b"".join(b"".join(r) for _, r in runs), dtype=np.uint8).reshape(-1, width)
        back = np.empty(len(order), dtype=np.int64)
        back[by_run] = np.arange(len(order))
        bits = seen_earlier(rows[back], prefix, np.concatenate(ids)[back], length)[by_run]
        return pa.table({"shard": table["shard"], "part": table["part"], "a": pa.array([bits[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                         "b": pa.array([b""] * len(ids), pa.binary()), "c": pa.array([b"earlier"] * len(ids), pa.binary())})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()),
                             "removed": pa.array([], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), "kept": pa.array([], pa.binary())})
        shard, found, earlier = read(table, replies)
        bits = np.concatenate([*(np.frombuffer(earlier[p], dtype=np.int64) for p in sorted(earlier)), np.zeros(0, np.int64)])
        gone = mark_removed(shard, found, bits)
        n = len(shard.data)
        edge = np.zeros(n + 1, dtype=bool)
        edge[shard.bounds] = True
        padded = np.concatenate([[False], gone, [False]])
        starts = np.flatnonzero(gone & (~padded[:-2] | edge[:-1]))
        ends = np.flatnonzero(gone & (~padded[2:] | edge[1:])) + 1
        owner = shard.owner(starts)
        spans = pa.StructArray.from_arrays([pa.array((v - shard.bounds[owner]).astype(np.int32)) for v in (starts, ends)], names=["start", "end"])
        cuts = pa.array(np.searchsorted(owner, np.arange(len(table) + 1)).astype(np.int32))
        kept = np.concatenate([[0], np.cumsum(~gone)])[shard.bounds].astype(np.int64)
        rest = pa.Array.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(kept), pa.py_buffer(shard.data[~gone])])
        return pa.table({"id": table["id"], "n_bytes": pa.array(np.diff(shard.bounds)), "removed": pa.ListArray.from_arrays(cuts, spans), "kept": rest.cast(pa.binary())})

    texts = dealt.groupBy("shard")
    shared = texts.applyInArrow(send_grams, PACKED).groupBy("part").applyInArrow(find_shared, PACKED)
    runs = texts.cogroup(shared.groupBy("shard")).applyInArrow(send_suffixes, PACKED)
    replies = shared.union(runs.groupBy("part").applyInArrow(merge, PACKED))
    done = texts.cogroup(replies.groupBy("shard")).applyInArrow(
        cut, "id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    return done.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document what 50 bytes or more repeat of earlier documents."""
    done = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
