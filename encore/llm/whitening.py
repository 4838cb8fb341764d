"""Embedding whitening: centred vectors on their principal components, each with variance one.

Vector components are scaled to whole numbers, so counts, sums and cross-products of all
vectors are exact, whatever the number and order of tasks. Each task packs the bits of every
dimension across its rows into 64-bit words, one plane per bit. The number of ones that two
planes share, weighted by the places of both bits, adds up to the cross-product of two
dimensions. The products are centred as whole numbers before they become floating point.

Every distinct scaled vector counts once, so copies don't pull the components. What reaches
the driver has one number per pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.text_batches import nested
from encore.session import scratch_path

#: Steps per unit of a vector component.
SCALE = 256
#: Scaled components beyond this size count as this size.
LARGEST = 1 << 47
#: Whole numbers below this fit numpy's integers, larger ones are Python's.
EXACT = 1 << 62


def scaled(vector: Column) -> Column:
    """The vector in whole steps; null where it is null or empty or holds null or non-finite entries."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(values, lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.when(finite & (F.size(values) > 0), steps)


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    size = len(values) // len(column)
    if (np.diff(column.offsets.to_numpy()) != size).any():
        raise ValueError("vectors have different lengths")
    return values.reshape(len(column), size)


def whole_numbers(bound: int) -> type:
    return np.int64 if bound < EXACT else object


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Non-negative columns of ``x`` as packed bits: [bit, column, word of 64 rows]."""
    bits = max(1, int(x.max()).bit_length())
    words = -(-len(x) // 64)
    planes = np.zeros((bits, x.shape[1], words * 8), dtype=np.uint8)
    columns = np.ascontiguousarray(x.T)
    for bit in range(bits):
        packed = np.packbits((columns >> bit & 1).astype(np.uint8), axis=1)
        planes[bit, :, : packed.shape[1]] = packed
    return planes.view(np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns of ``x`` and a last column of ones, as Python numbers.

    So the last row holds the columns' sums and the number of rows.
    """
    low = np.append(x.min(axis=0), 0)
    shifted = np.column_stack([x - low[:-1], np.ones(len(x), dtype=np.int64)])
    planes = bit_planes(shifted)
    bits, size, words = planes.shape
    flat = planes.reshape(bits * size, words)
    shared = np.zeros((len(flat), len(flat)), dtype=np.int64)
    for k, plane in enumerate(flat):
        shared[k, k:] = np.bitwise_count(plane & flat[k:]).sum(axis=1, dtype=np.int64)
    shared = (np.triu(shared) + np.triu(shared, 1).T).reshape(bits, size, bits, size)
    kind = whole_numbers(len(x) << 2 * max(bits, int(np.abs(low).max()).bit_length()) + 2)
    products = np.zeros((size, size), dtype=kind)
    for i in range(bits):
        for j in range(bits):
            products += shared[i, :, j, :].astype(kind) * (1 << i + j)
    low, sums = low.astype(kind), products[-1]
    return (products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)).astype(object)


def scatter(vectors: DataFrame) -> np.ndarray | None:
    """Cross-products, sums and count of all rows of ``x``; None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = cross_products(matrix(batch.column(0)))
                if total is not None and len(total) != len(found):
                    raise ValueError("vectors have different lengths")
                total = found if total is None else total + found
        if total is not None:
            a, b = np.triu_indices(len(total))
            values = pa.array([Decimal(int(v)) for v in total[a, b]], pa.decimal128(38, 0))
            sizes = np.full(len(a), len(total))
            yield pa.RecordBatch.from_arrays([pa.array(k.astype(np.int32)) for k in (sizes, a, b)] + [values], names=["size", "a", "b", "v"])

    parts = vectors.select("x").mapInArrow(run, "size int, a int, b int, v decimal(38,0)")
    rows = parts.groupBy("size", "a", "b").agg(F.sum("v").alias("v")).collect()
    if not rows:
        return None
    if len({r.size for r in rows}) > 1:
        raise ValueError("vectors have different lengths")
    total = np.zeros((rows[0].size, rows[0].size), dtype=object)
    for r in rows:
        total[r.a, r.b] = total[r.b, r.a] = int(r.v)
    return total


@dataclass
class Whitening:
    """Number of distinct vectors, their sums, and components by falling variance (rows of ``axes``).

    ``explained`` is each component's share of the total variance.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def components(total: np.ndarray | None) -> Whitening:
    """Principal components from exact cross-products."""
    if total is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, sums = total[-1, -1], total[-1, :-1]
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1].clip(0), axes.T[::-1]
    whole = float(np.trace(centred) / (n * n))
    variances = np.where(variances > len(variances) * np.finfo(float).eps * variances[0], variances, 0)
    return Whitening(int(n), [int(s) for s in sums], axes, variances, variances / whole if whole else np.full(len(variances), np.nan))


def distinct_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Each usable scaled vector once, as ``x``, stored in the shared scratch folder."""
    path = scratch_path(df.sparkSession, "distinct-vectors")
    # Equal vectors are merged before the exchange, so one that fills the table is no burden.
    df.select(scaled(df[vector]).alias("x")).where("x IS NOT NULL").distinct().write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Fit on the rows of ``x``, for instance those of ``distinct_vectors``."""
    return components(scatter(vectors))


def whiten(df: DataFrame, model: Whitening, x: Column, most: int | None = None) -> DataFrame:
    """``row`` (all columns), ``whitened`` and ``deviation`` for each row whose scaled vector ``x`` isn't null.

    ``whitened`` holds the vector's place on the first ``most`` components (default: all),
    null on a component without variance. ``deviation`` is the sum over dimensions of
    (n * x - sum)^2, exact; null if it has over 38 digits. Repeated rows are each answered.
    """
    n, sums = model.n, np.array(model.sums, dtype=object)
    variances = model.variances[:most]
    with np.errstate(divide="ignore"):
        turn = model.axes[:most].T / np.sqrt(np.where(variances > 0, variances, np.nan))
    largest = max(map(abs, model.sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = matrix(batch.column(1))
            kind = whole_numbers(steps.shape[1] * (n * int(np.abs(steps).max()) + largest) ** 2)
            apart = n * steps.astype(kind) - sums.astype(kind)
            squares = (apart * apart).sum(axis=1)
            places = (apart / n).astype(np.float64) @ turn
            lists = nested(places.ravel(), np.arange(len(places) + 1) * places.shape[1])
            flat = pa.array(places.ravel(), from_pandas=True)  # NaN becomes null
            lists = pa.ListArray.from_arrays(lists.offsets, flat)
            exact = pa.array([Decimal(int(v)) if v < 10 ** 38 else None for v in squares], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, exact], names=["row", "whitened", "deviation"])

    given = df.select(F.struct("*").alias("row"), x.alias("x")).where("x IS NOT NULL")
    return given.mapInArrow(run, T.StructType([
        given.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))]))


def identity_error(vectors: DataFrame, model: Whitening, most: int) -> float | None:
    """How far the covariance of the whitened rows of ``x`` is from the identity, at most."""
    used = [i for i, v in enumerate(model.variances[:most]) if v > 0]
    if not used:
        return None
    found = whiten(vectors, model, vectors["x"], most)
    pairs = [(i, j) for i in used for j in used if i <= j]
    row = found.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(row, pairs, strict=True))


def whitened_embeddings(spark: SparkSession, data_dir: str, most: int = 4) -> DataFrame:
    """Every usable embedding on the first four components, one row per component."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = distinct_vectors(embeddings)
    model = fit_whitening(vectors)
    error = identity_error(vectors, model, most)
    found = whiten(embeddings.select("vec_id", "embedding"), model, scaled(F.col("embedding")), most)
    explained = F.array(*[F.lit(float(v)) for v in model.explained[:most]]).cast("array<double>")
    return found.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
