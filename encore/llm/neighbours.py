"""Approximate nearest neighbours by cosine: a small-world graph per shard of vectors.

Each shard holds a few thousand vectors and one hierarchical navigable small-world graph,
stored as flat neighbour arrays, one per layer. Candidate links of a layer come from an
exact comparison within the shard, which is small enough for it. Blocks of queries walk
every shard's graph side by side, and each query's best rows of all shards are merged.

Equal vectors would link only to each other, so a shard keeps no more copies of a vector
than a result can hold; those with the smallest ids, which are the ones to return. Repeated
rows (the same id and vector) are one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_BLOCK = 2048
#: Links kept per vector and layer are twice LINKS at most; WIDTH is the search's candidate list.
LINKS, WIDTH = 16, 96


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and all components finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of huge or tiny components in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _links(x: np.ndarray) -> np.ndarray:
    """Each row's linked rows, padded with the row itself."""
    n, most = len(x), min(3 * LINKS, len(x) - 1)
    if most < 1:
        return np.zeros((n, 1), dtype=np.int32)
    near, score = np.empty((n, most), dtype=np.int64), np.empty((n, most))
    for at in range(0, n, 1024):
        s = x[at: at + 1024] @ x.T
        s[np.arange(len(s)), np.arange(at, at + len(s))] = -np.inf
        top = np.argpartition(-s, most - 1, axis=1)[:, :most]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(s, top, 1), axis=1, kind="stable"), 1)
        near[at: at + len(s)], score[at: at + len(s)] = top, np.take_along_axis(s, top, 1)
    # A candidate is linked unless a nearer linked one is closer to it than the row is.
    chosen = np.zeros((n, most), dtype=bool)
    for c in range(most):
        room = chosen.sum(axis=1) < LINKS
        closest = np.full(n, -np.inf)
        for b in range(c):
            rows = np.flatnonzero(chosen[:, b] & room)
            closest[rows] = np.maximum(closest[rows], (x[near[rows, b]] * x[near[rows, c]]).sum(axis=1))
        chosen[:, c] = room & (closest < score[:, c])
    a, c = np.nonzero(chosen)
    b, s = near[a, c], score[a, c]
    ends = np.unique(np.column_stack([np.concatenate([a, b]), np.concatenate([b, a])]), axis=0, return_index=True)
    a, b, s = ends[0][:, 0], ends[0][:, 1], np.concatenate([s, s])[ends[1]]
    order = np.lexsort((-s, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < 2 * LINKS
    out = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    out[a[fits], place[fits]] = b[fits]
    return out


def build_graph(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the rows of ``x`` and one link array per layer, the base first.

    In that order the rows of each layer come first, so layer k links rows 0..len-1.
    """
    order = np.random.default_rng(len(x)).permutation(len(x))
    x, layers, n = x[order], [], len(x)
    while True:
        layers.append(_links(x[:n]))
        n //= LINKS
        if n < 2:
            return order, layers


def search_graph(x: np.ndarray, layers: list[np.ndarray], q: np.ndarray, width: int) -> np.ndarray:
    """For each row of ``q`` the (up to ``width``) nearest rows of ``x`` that the walk finds, -1 for none."""
    score = lambda rows, who: np.einsum("qkd,qd->qk", x[rows], q[who])
    every = np.arange(len(q))
    at = np.zeros(len(q), dtype=np.int64)
    best = score(at[:, None], every)[:, 0]
    for layer in reversed(layers[1:]):
        moving = every
        while len(moving):
            around = layer[at[moving]]
            s = score(around, moving)
            k = s.argmax(axis=1)
            better = s[np.arange(len(k)), k] > best[moving]
            moving, k = moving[better], k[better]
            at[moving], best[moving] = around[better, k], s[better, k]
    width = min(width, len(x))
    found = np.full((len(q), width), -1, dtype=np.int64)
    scores, done = np.full((len(q), width), -np.inf), np.ones((len(q), width), dtype=bool)
    found[:, 0], scores[:, 0], done[:, 0] = at, best, False
    seen = np.zeros((len(q), len(x)), dtype=bool)
    seen[every, at] = True
    active = every
    while len(active):
        k = np.where(done[active], -np.inf, scores[active]).argmax(axis=1)
        done[active, k] = True
        around = np.sort(layers[0][found[active, k]], axis=1)
        fresh = ~seen[active[:, None], around]
        fresh[:, 1:] &= around[:, 1:] != around[:, :-1]
        seen[active[:, None], around] = True
        s = np.where(fresh, score(around, active), -np.inf)
        all_scores = np.concatenate([scores[active], s], axis=1)
        top = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        pick = lambda a, b: np.take_along_axis(np.concatenate([a, b], axis=1), top, 1)
        scores[active] = np.take_along_axis(all_scores, top, 1)
        found[active], done[active] = pick(found[active], np.where(fresh, around, -1)), pick(done[active], ~fresh)
        active = active[~done[active].all(axis=1)]
    return found


def build_index(vectors: DataFrame, id_col: str, vector_col: str, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: shard, size (of a vector), ids, vectors and links (flat arrays), layers (rows in each)."""
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull())
    copies = Window.partitionBy("v").orderBy("id")
    rows = rows.dropDuplicates(["id", "v"]).withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).drop("_n")
    shards = {r.size: -(-r.n // shard_rows) for r in rows.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    size = F.size("v")
    many = F.lit(1)
    for s, n in shards.items():
        many = F.when(size == s, n).otherwise(many)
    placed = rows.select("id", "v", size.alias("size"), F.pmod(F.xxhash64("id", "v"), many).cast("int").alias("shard"))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending")])
        d = table["size"][0].as_py()
        x = _matrix(table["v"], d)
        order, layers = build_graph(_unit(x))
        return pa.table({
            "size": pa.array([d], pa.int32()), "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "ids": pa.array([table["id"].to_numpy()[order].tobytes()], pa.binary()), "vectors": pa.array([x[order].tobytes()], pa.binary()),
            "links": pa.array([b"".join(a.astype(np.int32).tobytes() for a in layers)], pa.binary()),
            "layers": pa.array([[v for a in layers for v in a.shape]], pa.list_(pa.int32()))})

    return placed.groupBy("size", "shard").applyInArrow(build, "size int, shard int, ids binary, vectors binary, links binary, layers array<int>")


def nearest(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
            width: int = WIDTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank (from 1), the neighbour's id and score, its exact cosine in double precision.

    Vectors that are null, zero or not finite take no part, and only vectors of equal size
    are compared. A query never finds rows with its own id. Ties go to the smaller id, and
    fewer than ``k`` candidates are all returned.
    """
    index = build_index(vectors, id_col, vector_col, k, shard_rows)
    asked = queries.select(queries[id_col].cast("long").alias("id"), queries[vector_col].cast("array<double>").alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull()).distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = (asked.select(F.size("v").alias("size"), F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("block"), "id", "v")
              .groupBy("size", "block").applyInArrow(lambda t: pa.table({
                  "size": t["size"][:1], "block": t["block"][:1], "q_ids": pa.array([t["id"].to_numpy().tobytes()], pa.binary()),
                  "q_vectors": pa.array([_matrix(t["v"], t["size"][0].as_py()).tobytes()], pa.binary())}),
                  "size int, block int, q_ids binary, q_vectors binary"))
    pairs = (index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, ["size", "block"]))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind, row=row: np.frombuffer(row[name], dtype=kind)
                ids, q_ids, d = read("ids", np.int64), read("q_ids", np.int64), row["size"]
                x, q = read("vectors", np.float64).reshape(-1, d), read("q_vectors", np.float64).reshape(-1, d)
                flat, layers, at = read("links", np.int32), [], 0
                for a, b in zip(row["layers"][::2], row["layers"][1::2], strict=True):
                    layers.append(flat[at: at + a * b].reshape(a, b))
                    at += a * b
                x, q = _unit(x), _unit(q)
                found = search_graph(x, layers, q, max(width, 4 * k))
                who, place = np.nonzero(found >= 0)
                rows = found[who, place]
                other = ids[rows] != q_ids[who]
                who, rows = who[other], rows[other]
                score = np.clip((x[rows] * q[who]).sum(axis=1), -1, 1)
                order = np.lexsort((ids[rows], -score, who))
                who, rows, score = who[order], rows[order], score[order]
                best = np.arange(len(who)) - np.searchsorted(who, who) < k
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[who[best]]), pa.array(ids[rows[best]]), pa.array(score[best])],
                                                 names=["query_id", "id", "score"])

    # A walk takes far longer than its bytes suggest, so tasks follow the number of walks.
    walks = blocks * (vectors.count() // shard_rows + 1)
    found = pairs.repartition(max(64, walks // 8), "size", "shard", "block").mapInArrow(search, "query_id long, id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
