"""Remove passages that occur earlier in the corpus, judged on windows of consecutive words.

Most windows occur once, so moving all of them to find the repeated ones would be wasteful.
A count-min sketch rules them out first: each task counts its windows in two rows of
counters, and the tasks' sketches are merged. A sketch counts a window too high at times,
but never too low. A second pass over the texts moves only windows that may be repeated,
groups them exactly and finds the first place of each. So the sketch decides how much moves
and never what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.text_batches import BYTE_CODES, NON_BLANK, Texts, Words, bound_batches, mix, pieces, range_hashes

#: Counters per row of the sketch, as a power of two: at least, and at most (64 MB a row).
FEWEST, MOST = 16, 28
#: Bytes of a sketch row that are merged together.
SLICE = 1 << 20
#: Text per sketch of a large input.
TASK_BYTES = 1 << 27
#: The place of rows without an id: before all others.
NO_ID = -(1 << 63)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and two hashes (64 and 32 bits) of every window of ``size`` words within one text."""
    codes = mix(range_hashes(BYTE_CODES[words.texts.data], words.starts, words.ends))
    last = np.repeat(words.bounds[1:], words.counts) - size
    at = np.flatnonzero(np.arange(len(words)) <= last)
    return at, mix(range_hashes(codes, at, at + size)), mix(range_hashes(mix(~codes), at, at + size)) >> np.uint64(32)


class Sketch:
    """Two rows of counters that stop at two, as bits: ``once`` and ``again``."""

    def __init__(self, bits: int, again: np.ndarray | None = None):
        self.bits = bits
        self.once = np.zeros((2, 1 << bits - 3), dtype=np.uint8) if again is None else None
        self.again = np.zeros_like(self.once) if again is None else again

    def cells(self, hashes: np.ndarray) -> list[np.ndarray]:
        return [hashes >> np.uint64(64 - self.bits), hashes & np.uint64((1 << self.bits) - 1)]

    def add(self, hashes: np.ndarray) -> None:
        for once, again, cells in zip(self.once, self.again, self.cells(hashes), strict=True):
            cells = np.sort(cells)
            repeated = np.append(False, cells[1:] == cells[:-1])
            set_bits(again, cells[repeated | read_bits(once, cells)])
            set_bits(once, cells)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been added more than once."""
        first, second = (read_bits(row, cells) for row, cells in zip(self.again, self.cells(hashes), strict=True))
        return first & second


def read_bits(row: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (row[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def set_bits(row: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of sorted cells."""
    if len(cells):
        place, bit = cells >> np.uint64(3), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        row[place[first]] |= np.bitwise_or.reduceat(bit, first)


def count_windows(texts: DataFrame, size: int) -> Sketch:
    """The merged sketch of all windows in the column ``text``.

    It has a counter per four bytes of text in each row, within fixed limits; where the
    limit is reached, more single windows pass for repeated ones.
    """
    amount = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((amount // 4).bit_length(), FEWEST), MOST)
    width = min(SLICE, 1 << bits - 3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(bits)
        for batch in batches:
            for _, _, piece in pieces(batch.column(0)):
                sketch.add(window_hashes(piece.words(NON_BLANK), size)[1])
        for at, (once, again) in enumerate(zip(sketch.once.reshape(-1, width), sketch.again.reshape(-1, width), strict=True)):
            if once.any():
                packed = [pa.array([pa.compress(row, "zstd", asbytes=True)]) for row in (once, again)]
                yield pa.RecordBatch.from_arrays([pa.array([at]), *packed], names=["at", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, again = None, np.zeros(width, dtype=np.uint8), np.zeros(width, dtype=np.uint8)
        for batch in batches:
            for place, *rows in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                more, twice = (np.frombuffer(pa.decompress(r, width, "zstd"), dtype=np.uint8) for r in rows)
                at = place
                again |= twice | once & more
                once |= more
        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([again.tobytes()])], names=["at", "again"])

    # A task's sketch is as large for little text as for much, so small inputs are read by fewer tasks.
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, amount // TASK_BYTES)
    sketches = texts.select("text").coalesce(tasks).mapInArrow(count, "at long, once binary, again binary")
    total = np.zeros((2 << bits - 3) // width * width, dtype=np.uint8)
    for row in sketches.groupBy("at").applyInArrow(merge, "at long, again binary").collect():
        total[row.at * width: (row.at + 1) * width] = np.frombuffer(row.again, dtype=np.uint8)
    return Sketch(bits, total.reshape(2, -1))


def repeated_places(texts: DataFrame, sketch: Sketch, size: int) -> DataFrame:
    """``id``, ``mark``, ``at`` and ``n``: n words from word ``at`` on are repeated from an earlier place.

    Places are ordered by id, then word. ``texts`` has ``id``, ``text`` and ``mark``, a hash
    of the text that keeps apart rows with the same id.
    """
    known = texts.sparkSession.sparkContext.broadcast((sketch.bits, sketch.again))

    def find(ids: np.ndarray, marks: np.ndarray, piece: Texts) -> Iterator[pa.RecordBatch]:
        words = piece.words(NON_BLANK)
        at, one, two = window_hashes(words, size)
        kept = Sketch(*known.value).repeated(one)
        at, one, two = at[kept], one[kept], two[kept]
        text = words.owner[at]
        ids, marks, at = ids[text], marks[text], at - words.bounds[text]
        order = np.lexsort((at, ids)) if (np.diff(ids) < 0).any() else np.arange(len(ids))
        order = order[np.argsort(one[order], kind="stable")]
        ids, marks, at, one, two = (v[order] for v in (ids, marks, at, one, two))
        # Windows that this piece holds at an earlier place are settled here, however many copies there are.
        new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))[: len(one)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        open_ = (ids == ids[first]) & (at == at[first])
        back = np.flatnonzero(open_)[np.argsort(order[open_])]  # in text order, neighbours pack better
        yield batch(ids[back], marks[back], at[back], np.zeros(len(back)), one[back], two[back])
        ids, marks, at = (v[~open_] for v in (ids, marks, at))
        order = np.lexsort((at, marks, ids))
        ids, marks, at = (v[order] for v in (ids, marks, at))
        apart = (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1]) | (at[1:] > at[:-1] + size)
        start = np.flatnonzero(np.append(True, apart)[: len(ids)])
        end = np.append(start[1:], len(ids))[: len(start)] - 1
        spread = mix(start.astype(np.uint64))
        yield batch(ids[start], marks[start], at[start], at[end] + size - at[start], spread, spread)

    def batch(*columns: np.ndarray) -> pa.RecordBatch:
        # A column takes eight bytes in an exchange, so small numbers share one.
        ids, marks, at, n, one, two = (v.astype(np.int64) for v in columns)
        return pa.RecordBatch.from_arrays([pa.array(v) for v in (one, two << 32 | at, ids, marks << 32 | n)], names=["one", "two_at", "id", "mark_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            ids, marks = (given.column(k).to_numpy() for k in ("id", "mark"))
            for a, b, piece in pieces(given.column("text")):
                yield from find(ids[a:b], marks[a:b], piece)

    found = texts.select("id", "mark", "text").mapInArrow(run, "one long, two_at long, id long, mark_n long")
    high, low = (lambda c: F.shiftright(c, 32).cast("int")), (lambda c: F.col(c).bitwiseAND(0xFFFFFFFF).cast("int"))
    found = found.repartition("one").select("id", high("mark_n").alias("mark"), low("two_at").alias("at"), low("mark_n").alias("n"),
                                            "one", high("two_at").alias("two"))
    earlier = Window.partitionBy("one", "two", "n").orderBy("id", "at")
    settled = found.withColumn("rank", F.rank().over(earlier)).where((F.col("n") > 0) | (F.col("rank") > 1))
    return settled.select("id", "mark", "at", F.when(F.col("n") > 0, F.col("n")).otherwise(size).alias("n"))


def without_words(texts: Texts, at: np.ndarray, n: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Remove words at..at+n of the given texts and join the others by one space."""
    words = texts.words(NON_BLANK)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, words.bounds[text] + at, 1)
    np.add.at(change, words.bounds[text] + at + n, -1)
    kept = np.cumsum(change)[:-1] == 0
    starts, sizes, owner = words.starts[kept], (words.ends - words.starts)[kept] + 1, words.owner[kept]
    ends = np.cumsum(sizes)
    data = np.append(texts.data, np.uint8(32))[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]
    data[ends - 1] = 32
    # Each text's last space goes.
    bounds = np.append(0, ends)[np.searchsorted(owner, np.arange(len(texts) + 1))]
    some = np.flatnonzero(np.diff(bounds))
    data = np.delete(data, bounds[some + 1] - 1)
    bounds = bounds - np.append(0, np.cumsum(np.diff(bounds) > 0))
    joined = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    left = np.bincount(owner, minlength=len(texts))
    return {"kept": joined.cast(pa.large_string()).cast(pa.string()), "n_words": words.counts, "n_removed": words.counts - left}


def remove_repeated_windows(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 20) -> DataFrame:
    """``row`` (all columns), ``kept``, ``n_words`` and ``n_removed`` of each text.

    A word goes if a window of ``size`` words that covers it also starts at an earlier place:
    in a row with a smaller id, or earlier in the same row. Windows are judged on the texts
    as given. Words are separated by white space of ASCII; ``kept`` joins those that stay by
    one space. Null and empty texts have no words, and texts shorter than a window lose none.
    Ids are whole numbers; null comes before all others. Repeated rows (same id and text) are
    at the same place, so they lose the same words and none to each other.
    """
    bound_batches(df.sparkSession)
    text = F.coalesce(df[text_col].cast("string"), F.lit(""))
    keys = F.coalesce(df[id_col].cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text).alias("mark")
    texts, rows = df.select(*keys, text.alias("text")), df.select(*keys, F.struct("*").alias("row"))
    found = repeated_places(texts, count_windows(texts, size), size)
    places = found.groupBy("id", "mark").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))
    joined = rows.join(places, ["id", "mark"], "left").select("row", "at", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, piece in pieces(pc.struct_field(batch.column("row"), text_col).cast(pa.string())):
                at, n = (batch.column(k).slice(a, b - a) for k in ("at", "n"))
                owner = np.repeat(np.arange(b - a), at.value_lengths().fill_null(0).to_numpy())
                found = without_words(piece, at.flatten().to_numpy(), n.flatten().to_numpy(), owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(a, b - a), found["kept"], pa.array(found["n_words"]), pa.array(found["n_removed"])],
                    names=["row", "kept", "n_words", "n_removed"])

    return joined.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("kept", T.StringType()),
                                                T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, with a digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
