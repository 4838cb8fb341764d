"""Near copies by n-gram Jaccard similarity, with token-combination prefixes.

Two texts are linked when their sets of word shingles have a Jaccard similarity of at
least ``percent``/100. Candidates share an index key:

* A text's shingles are ordered from rare to common. Linked sets of n shingles share one
  of their first n - ceil(t n) + 1. Where those are all rare, each is a key of its own.
* Common shingles would put thousands of unrelated texts under one key. Where the prefix
  reaches them, it is extended to 2 (d + 1) shingles, d being the most by which a linked
  set can differ. Among so many, two neighbours are shared and adjacent in both texts, so
  a pair of neighbouring common shingles is a key, and a single rare one still is. This
  holds above a similarity of two thirds; up to there, each shingle of the prefix is a key.

Texts with equal sets are one class from the start. Under each key every class is
compared only with the key's most copied class (its hub); what stays apart is then
compared in blocks around that hub. So no step lists all pairs of a group, and every
link between groups is still found. Sizes and small sketches rule out most candidates, never
a link; sets of the others are compared exactly, by 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_batches import NON_BLANK, Texts, annotate, bound_batches, mix, nested, pieces
from encore.operators.components import linked_components
from encore.session import checkpoint_root, scratch_path

#: Shingle counts are kept per bucket of hashes: 2^18 counters, 2 MB at any input size.
BUCKET_BITS = 18
#: Bits of the sketch by which most candidates are ruled out without reading their sets. Large
#: sets also have a fine one, with a bit or more for each shingle.
SKETCH_BITS = 512
#: Bits of the filter for texts whose sets are read (8 MB at any input size), and of one page of it.
FILTER_BITS, PAGE_BITS = 1 << 26, 1 << 15
#: Classes around one hub are compared in blocks of about this many.
BLOCK = 256


def shingles(texts: Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer words is one shingle."""
    words = texts.words(NON_BLANK)
    h = words.hashes
    rolled = h[: max(len(h) - size + 1, 0)].copy()
    for i in range(1, size):
        rolled = mix(rolled) + h[i: len(h) - size + 1 + i]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(rolled[a: b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = mix(np.array([whole], dtype=np.uint64))[0] ^ x
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(h[:0])
    return sets


def _identity(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    sums = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    return mix(sums + np.array([len(s) for s in sets], dtype=np.uint64)).view(np.int64)


def _sketches(sets: list[np.ndarray], *, fine: bool) -> pa.Array:
    """For each set, bits that tell whether an odd number of its hashes fall on each.

    There are SKETCH_BITS of them or, if ``fine``, the next power of two from the set's size on.
    The two halves of a sketch, combined by XOR, are the sketch of half as many bits.
    """
    bits = [max(SKETCH_BITS, 1 << max(len(s) - 1, 0).bit_length() if fine else 0) for s in sets]
    odd = [(np.bincount((s & np.uint64(b - 1)).astype(np.int64), minlength=b) & 1).astype(np.uint8) for s, b in zip(sets, bits, strict=True)]
    packed = np.packbits(np.concatenate([*odd, np.zeros(0, np.uint8)]))
    return nested(packed.view(np.int64), np.concatenate([[0], np.cumsum(bits)]) // 64)


def _sketches_allow(n: Column, sketch: Column, other_n: Column, other_sketch: Column, percent: int) -> Column:
    """Whether two sets can be linked, by their sizes and sketches.

    Each bit that differs stands for a shingle that one set lacks. Sets of similar size have
    sketches of equal length, or one is twice as long and is folded.
    """
    xor = lambda x, y: x.bitwiseXOR(y)

    def folded(own: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), xor)).otherwise(own)

    differ = F.aggregate(F.zip_with(folded(sketch, other_sketch), folded(other_sketch, sketch), lambda x, y: F.bit_count(xor(x, y))),
                         F.lit(0), lambda a, x: a + x)
    return F.when(100 * F.least(n, other_n) >= percent * F.greatest(n, other_n),
                  differ * (100 + percent) <= (100 - percent) * (n + other_n)).otherwise(False)


def shingle_counts(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """How many (text, shingle) pairs fall into each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, texts in pieces(batch.column(0)):
                for s in shingles(texts, size):
                    np.add.at(total, (s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    bound_batches(docs.sparkSession)
    rows = docs.select(docs[text_col].cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def index_keys(s: np.ndarray, counts: np.ndarray, common: float, percent: int) -> np.ndarray:
    """The keys under which a set of shingles is indexed; none if only an equal set can link."""
    n = len(s)
    apart = n * (100 - percent) // percent
    if apart == 0:
        return s[:0]
    pairs = 3 * percent > 200  # else small linked sets may share no neighbours
    times = counts[(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    order = np.argsort(times, kind="stable")
    reach = max(n - -(-percent * n // 100) + 1, 2 * (apart + 1))
    s, often = s[order[:reach]], times[order[:reach]] > common
    prefix = n - -(-percent * n // 100) + 1
    if not pairs or not often[prefix - 1]:
        return s[:prefix]
    both = often[:-1] & often[1:]
    return np.concatenate([s[~often], mix(mix(s[:-1][both]) + s[1:][both])])


def _compare(rows: pa.Table, percent: int) -> pa.Table:
    """Links that join different components within one block of sets.

    Rows with ``asks`` are compared with all others. A found link merges two components, and
    merged ones are not linked again, so fewer links than rows come back.
    """
    ids, comps, asks = (rows[c].to_numpy() for c in ("cls", "component", "asks"))
    sets = rows["shingles"].combine_chunks()
    flat, ends = sets.flatten().to_numpy(), sets.offsets.to_numpy()
    sizes = np.diff(ends)
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(flat, kind="stable")
    ranked, owner = flat[order], owner[order]
    label = np.unique(comps, return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(asks):
        own = flat[ends[i] - ends[0]: ends[i + 1] - ends[0]]
        lo, hi = np.searchsorted(ranked, own), np.searchsorted(ranked, own, side="right")
        spans = hi - lo
        at = np.repeat(lo - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        shared = np.bincount(owner[at], minlength=len(ids))
        for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared)):
            if label[i] != label[j]:
                label[label == label[j]] = label[i]
                links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _mark_possible(rows: pa.Table, percent: int) -> pa.Table:
    """The rows of one block that a row with ``asks`` could link to, by size and sketch, and those rows.

    Only rows of different components count.
    """
    comps, sizes, asks = (rows[c].to_numpy() for c in ("component", "n", "asks"))
    lists = rows["sketch"].combine_chunks()
    flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    ends = ends - ends[0]
    words = np.diff(ends)
    fold = lambda x: x[..., : x.shape[-1] // 2] ^ x[..., x.shape[-1] // 2:]
    same = {w: np.flatnonzero(words == w) for w in np.unique(words)}
    whole = {w: np.stack([flat[ends[i]: ends[i + 1]] for i in at]) for w, at in same.items()}
    halved = {w: fold(x) for w, x in whole.items() if w // 2 in whole}
    alive = np.zeros(len(comps), dtype=bool)
    for i in np.flatnonzero(asks):
        own, w = flat[ends[i]: ends[i + 1]], words[i]
        for length, others in ((w, whole), (2 * w, halved), (w // 2, whole)):
            if length in others:
                at = same[length]
                differ = np.bitwise_count(others[length] ^ (own if length >= w else fold(own))).sum(axis=1, dtype=np.int64)
                near = (differ * (100 + percent) <= (100 - percent) * (sizes[at] + sizes[i])) & (comps[at] != comps[i])
                near &= 100 * np.minimum(sizes[at], sizes[i]) >= percent * np.maximum(sizes[at], sizes[i])
                alive[at[near]] = True
                alive[i] |= near.any()
    return rows.select(["hub", "cls", "component", "apart"]).filter(pa.array(alive))


def _blocks(placed: DataFrame) -> DataFrame:
    """Rows dealt to blocks (hub, _i, _j) in which every row with ``asks`` meets all others of its hub."""
    parts = (placed.groupBy("hub").agg(F.count(F.lit(1)).alias("_n"), F.count_if("asks").alias("_m")).where("_m > 0 and _n > 1")
             .select("hub", F.ceil(F.col("_n") / BLOCK).alias("_n"), F.ceil(F.col("_m") / BLOCK).alias("_m")))
    placed = placed.join(parts, "hub")
    slot = lambda n: F.pmod(F.xxhash64("cls"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = placed.where("asks").withColumn("_i", slot("_m")).withColumn("_j", every("_n"))
    asked = (placed.withColumn("_j", slot("_n")).withColumn("_i", every("_m"))
             .where(~F.col("asks") | (slot("_m") != F.col("_i"))).withColumn("asks", F.lit(False)))
    return asking.unionByName(asked).drop("_n", "_m")


def near_copy_links(classes: DataFrame, docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Links (a, b) between set classes that connect exactly what all links together connect.

    ``classes``: cls (the set's hash), copies (how many texts have it), id (the smallest of
    theirs), n (its size), sketch and fine (its sketches).
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    counts = shingle_counts(docs, text_col, size)
    common = 2 * counts.mean() + 16
    table = spark.sparkContext.broadcast(counts.astype(np.int32) if counts.max() < 2**31 else counts)

    def keys(texts: Texts) -> dict:
        sets = shingles(texts, size)
        found = [index_keys(s, table.value, common, percent).view(np.int64) for s in sets]
        bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])])
        return {"cls": _identity(sets), "keys": nested(np.concatenate(found or [np.zeros(0, np.int64)]), bounds)}

    indexed = stored(annotate(docs, text_col, keys, "cls long, keys array<long>", keep=[])
                     .select("found.cls", F.explode("found.keys").alias("key")), "near-copy-keys")
    shared = indexed.groupBy("key").agg(F.min("cls").alias("a"), F.max("cls").alias("b")).where("a <> b").select("key")
    members = stored(indexed.join(shared, "key").distinct().join(classes.select("cls", "copies"), "cls"), "near-copy-members")
    hubs = members.groupBy("key").agg(F.max(F.struct("copies", "cls"))["cls"].alias("hub"))
    around = members.join(hubs, "key").where("cls <> hub").select("hub", "cls").distinct()

    possible = _sketches_allow(F.col("n"), F.col("sketch"), F.col("_n"), F.col("_sketch"), percent)

    def with_sketches(pairs: DataFrame, sketch: str) -> DataFrame:
        hub_class = classes.select(F.col("cls").alias("hub"), F.col("n").alias("_n"), F.col(sketch).alias("_sketch"))
        return pairs.join(classes.select("cls", "n", F.col(sketch).alias("sketch")), "cls").join(hub_class, "hub")

    def possible_in_blocks(rows: DataFrame) -> DataFrame:
        """(hub, cls, component, apart) of rows that could link to a row with ``asks`` around their hub."""
        return (_blocks(rows.withColumn("apart", F.col("asks"))).groupBy("hub", "_i", "_j")
                .applyInArrow(lambda t: _mark_possible(t, percent), "hub long, cls long, component long, apart boolean").distinct())

    around = stored(with_sketches(around, "sketch").select("hub", "cls", "n", "sketch", possible.alias("possible")), "near-copy-pairs")
    others = possible_in_blocks(around.withColumn("asks", ~F.col("possible")).withColumn("component", F.col("cls"))).select("hub", "cls")
    maybe_near = around.where("possible").select("hub", "cls")
    alive = stored(maybe_near.union(others).distinct(), "near-copy-candidates")
    near_hub = stored(with_sketches(maybe_near, "fine").where(possible).select("hub", "cls"), "near-copy-hubs")

    wanted = alive.select("cls").union(near_hub.select("hub")).distinct().join(classes.select("cls", "id"), "cls")

    # One bit per class that is wanted, of FILTER_BITS in all, keeps other texts from being moved.
    bit = F.pmod("cls", F.lit(FILTER_BITS)) + 1
    pages = (wanted.select(F.bitmap_bucket_number(bit).alias("page"), F.bitmap_bit_position(bit).alias("at"))
             .groupBy("page").agg(F.bitmap_construct_agg("at").alias("bits")).toArrow())
    bits = np.zeros((FILTER_BITS // PAGE_BITS, PAGE_BITS // 8), dtype=np.uint8)
    for page, value in zip(pages["page"].to_pylist(), pages["bits"].to_pylist(), strict=True):
        bits[page - 1] = np.frombuffer(value, dtype=np.uint8)
    sent = spark.sparkContext.broadcast(bits.ravel())

    def identify(texts: Texts) -> dict:
        cls = _identity(shingles(texts, size))
        at = cls & (FILTER_BITS - 1)
        return {"cls": cls, "wanted": (sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)}

    def content(texts: Texts) -> dict:
        sets = shingles(texts, size)
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        return {"shingles": nested(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64), bounds)}

    given = docs.select(docs[id_col].alias("_id"), docs[text_col].cast("string").alias("text"))
    texts = annotate(given, "text", identify, "cls long, wanted boolean").where("found.wanted").select("row.*", "found.cls")
    texts = texts.join(wanted, (texts["cls"] == wanted["cls"]) & texts["_id"].eqNullSafe(wanted["id"]), "left_semi").dropDuplicates(["cls"])
    sets = stored(annotate(texts, "text", content, "shingles array<long>", keep=["cls"]).select("row.cls", "found.shingles"), "near-copy-sets")

    hub_sets = sets.select(F.col("cls").alias("hub"), F.col("shingles").alias("_hub"))
    both = F.size(F.array_intersect("_hub", "shingles"))
    near = (near_hub.join(sets, "cls").join(hub_sets, "hub")
            .where(100 * both >= percent * (F.size("_hub") + F.size("shingles") - both))
            .select(F.col("hub").alias("a"), F.col("cls").alias("b")).checkpoint())

    # Where classes around a hub are still apart, those outside its component ask all others.
    component = linked_components(near, "a", "b")
    placed = (alive.join(component.withColumnRenamed("node", "cls"), "cls", "left")
              .select("hub", "cls", F.coalesce("component", "cls").alias("component"))
              .join(component.select(F.col("node").alias("hub"), F.col("component").alias("_c")), "hub", "left")
              .withColumn("asks", F.col("component") != F.coalesce("_c", "hub")).drop("_c"))
    apart = stored(possible_in_blocks(placed.join(classes.select("cls", "n", F.col("fine").alias("sketch")), "cls"))
                   .withColumnRenamed("apart", "asks"), "near-copy-apart")
    rest = (_blocks(apart).join(sets, "cls").select("hub", "_i", "_j", "cls", "component", "asks", "shingles")
            .groupBy("hub", "_i", "_j").applyInArrow(lambda t: _compare(t, percent), "a long, b long"))
    return near.union(rest)


def near_copy_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """One row per input row: id, cls (its shingle set), n_shingles, component_id.

    component_id is the smallest id among all texts reachable over links. A text without
    words (or null) is linked with nothing and keeps its own id. Repeated rows are linked
    like any other copies. Blanks separate words, and A-Z is lower-cased.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    def describe(texts: Texts) -> dict:
        sets = shingles(texts, size)
        return {"cls": _identity(sets), "n": np.array([len(s) for s in sets], dtype=np.int64), "sketch": _sketches(sets, fine=False),
                "fine": _sketches(sets, fine=True)}

    found = annotate(docs, text_col, describe, "cls long, n long, sketch array<long>, fine array<long>", keep=[id_col])
    path = scratch_path(spark, "shingle-sets")
    found.select(F.col(f"row.`{id_col}`").alias("id"), "found.*").write.parquet(path)
    described = spark.read.parquet(path)
    classes = described.where("n > 0").groupBy("cls").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"), F.any_value("n").alias("n"),
        F.any_value("sketch").alias("sketch"), F.any_value("fine").alias("fine"))
    links = near_copy_links(classes, docs, id_col, text_col, size, percent)
    component = linked_components(links, "a", "b").select(F.col("node").alias("cls"), F.col("component").alias("root"))
    rooted = described.where("n > 0").join(component, "cls", "left").withColumn("root", F.coalesce("root", "cls"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    grouped = rooted.join(smallest, "root").select("id", "cls", "n", "component_id")
    alone = described.where("n = 0").select("id", "cls", "n", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(F.col("id").alias(id_col), "cls", F.col("n").alias("n_shingles"), "component_id")


def drop_near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """Keep one row of each near-copy group, the one with the smallest id, with all its columns.

    Rows without words are all kept.
    """
    groups = near_copy_groups(docs, id_col=id_col, text_col=text_col, size=size, percent=percent)
    keep = (groups.where("n_shingles > 0").groupBy("component_id")
            .agg(F.min(F.struct(F.col(id_col).alias("id"), "cls")).alias("k")).select("k.id", "k.cls"))

    def identify(texts: Texts) -> dict:
        sets = shingles(texts, size)
        return {"cls": _identity(sets), "empty": np.array([len(s) == 0 for s in sets], dtype=bool)}

    rows = annotate(docs, text_col, identify, "cls long, empty boolean")
    own = F.col(f"row.`{id_col}`")
    kept = (rows.where("not found.empty").join(keep, own.eqNullSafe(F.col("id")) & (F.col("found.cls") == F.col("cls")), "left_semi")
            .select("row", own.alias("id"), "found.cls").dropDuplicates(["id", "cls"]))
    return kept.select("row.*").unionByName(rows.where("found.empty").select("row.*"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_copy_groups(docs, size=3, percent=90).select("doc_id", "n_shingles", "component_id")
