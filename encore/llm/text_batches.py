"""Run a vectorised function over the text column of a DataFrame, piece by piece.

Texts arrive as Arrow batches and are cut into pieces of a few megabytes (one text is
never cut), so a task's memory follows the piece size and not the batch size. A piece
exposes the UTF-8 bytes of its texts as one numpy array, plus word boundaries and
64-bit word hashes computed for all texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 2 << 20

#: Word characters by UTF-8 byte after lower-casing A-Z: digits, letters, all non-ASCII.
ALNUM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Everything but the space and the five ASCII control blanks.
NON_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: ASCII upper case to lower case, other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        size = 1 << n.bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of codes[start:end], for many ranges at once."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


class Texts:
    """Consecutive texts of a batch: ``data`` holds their bytes, ``bounds`` the n+1 offsets."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def lowered(self) -> np.ndarray:
        return LOWER[self.data]

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]: self.bounds[i + 1]].tobytes()

    def words(self, kind: np.ndarray = ALNUM) -> Words:
        return Words(self, kind)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


class Words:
    """Maximal runs of word bytes: their start and end bytes, and where each text's words begin."""

    def __init__(self, texts: Texts, kind: np.ndarray):
        self.texts = texts
        n = len(texts.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = kind[texts.data]
        first = np.zeros(n + 1, dtype=bool)
        first[texts.bounds] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hashes of the words with A-Z lower-cased."""
        return mix(range_hashes(BYTE_CODES[self.texts.lowered], self.starts, self.ends))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, row after the last, texts) for pieces of about ``limit`` bytes; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield at, to, Texts(data[bounds[at]: bounds[to]], bounds[at: to + 1] - bounds[at])
        at = to


def bound_batches(spark: SparkSession) -> None:
    """Let tasks of this session move texts to Python in batches of about one piece; their number of rows alone is no bound."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PIECE_BYTES))


def annotate(df: DataFrame, text: str, find: Callable[[Texts], dict], fields: str,
             keep: list[str] | None = None, setup: Callable[[], object] | None = None) -> DataFrame:
    """Add a struct column ``found`` computed from each row's text.

    The result has two columns, so no name can clash: ``row``, a struct of the columns
    listed in ``keep`` (default: all), and ``found``, a struct of ``fields``. ``find``
    gets a piece of texts and returns an array for each field. A null text counts as empty.
    """
    bound_batches(df.sparkSession)
    keep = df.columns if keep is None else keep
    given = df.select(F.struct(*[df[c] for c in keep]).alias("row"),
                      *([] if text in keep else [df[text].cast("string").alias("text")]))
    result = T.StructType([given.schema["row"], T.StructField("found", T._parse_datatype_string(fields))])
    kinds = {f.name: f.dataType for f in result["found"].dataType}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = {k: to_arrow_type(v) for k, v in kinds.items()}
        if setup:
            setup()
        for batch in batches:
            rows = batch.column(0)
            texts = batch.column(1) if batch.num_columns > 1 else rows.field(text).cast(pa.string())
            for at, to, piece in pieces(texts):
                found = find(piece)
                columns = [as_arrow(found[k], kind) for k, kind in types.items()]
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(at, to - at), pa.StructArray.from_arrays(columns, names=list(types))],
                    names=["row", "found"])

    return given.mapInArrow(run, result)


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(kind)
    if isinstance(values, np.ndarray):
        return pa.array(values).cast(kind)
    return pa.array(values, type=kind)


def nested(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list array whose i-th list is values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
