"""Near duplicates by the Jaccard similarity of their word shingles.

1. Every text becomes the set of its distinct shingles, hashed.  Texts with equal
   sets go on as one.
2. Two permutations of the 32-bit numbers give the whole MinHash signature: the
   first scatters the shingles, the second is applied again and again, shifted
   circularly by one more place for each coordinate.
3. Signatures are cut into bands.  Sets that agree in a band belong to the same
   candidate group, however they are connected; a group costs one row per band and
   set, never one per pair.
4. Within each group the sets themselves are compared.  A search that compares each
   set reached only with those not reached yet yields a spanning forest of the
   exact links, so dense groups cost about one comparison per set.  Groups too large for a task
   are dealt out in parts, and the parts are compared with each other only where they
   did not turn out to be one class already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.tables import documents, identified, prepare_workers, saved, slices

SHINGLE_WORDS = 5
#: Sets are linked if 100 times their intersection is this many times their union.
SIMILARITY = 85
#: A pair just similar enough shares no band with a probability of 4 in a million.
BANDS, ROWS = 32, 7
#: Shingles that one task compares at once.
PART_SHINGLES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - shingle + 1)
    total = np.full(n, min(len(words), shingle), np.uint64)
    for k in range(min(shingle, len(words))):
        total = (total ^ hashed[k:k + n]) * _STEP
        total ^= total >> np.uint64(32)
    return np.unique(total)


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, applied in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: coordinate ``k`` is the least place under the second permutation shifted by ``k``."""
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32))
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    least = np.full(length, 0xFFFFFFFF, np.uint32)
    for low in range(0, len(scattered), 256):
        np.minimum(least, _permuted(scattered[low:low + 256] + shifts).min(axis=1), out=least)
    return least


def _describe(shingle: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                sizes, names, bands = [], [], []
                for text in batch.column("text").to_pylist():
                    found = shingle_set(text, shingle)
                    sizes.append(len(found))
                    names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                    bands.append([xxhash.xxh64_intdigest(row.tobytes(), i) for i, row in enumerate(
                        signature(found).reshape(BANDS, ROWS))] if len(found) else [])
                flat = np.array([b for row in bands for b in row], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()), pa.ListArray.from_arrays(np.cumsum([0, *map(len, bands)]).astype(np.int32), flat),
                ], ["doc_id", "row_key", "n_shingles", "node", "bands"])
    return work


def spanning_links(sets: list[np.ndarray], similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets whose similarity reaches ``similarity`` percent."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    values, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(size)])
    own = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    marked = np.zeros(len(values), np.uint8)
    left, links = np.arange(len(sets)), []
    while len(left) > 1:
        queue, left, flat = [left[0]], left[1:], flat[size[left[0]]:]
        while queue and len(left):
            at = queue.pop()
            n = size[left]
            low, high = np.searchsorted(n * 100, size[at] * similarity), np.searchsorted(n * similarity, size[at] * 100, "right")
            if low >= high:
                continue
            starts = np.concatenate([[0], np.cumsum(n)])
            marked[own[at]] = 1
            common = np.add.reduceat(marked[flat[starts[low]:starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
            marked[own[at]] = 0
            near = np.zeros(len(left), bool)
            near[low:high] = 100 * common >= similarity * (n[low:high] + size[at] - common)
            if near.any():
                links += [(int(order[at]), int(order[j])) for j in left[near]]
                queue.extend(left[near])
                flat, left = flat[np.repeat(~near, n)], left[~near]
    return links


def _compare(shingle: int, similarity: int):
    def work(part: pa.Table) -> pa.Table:
        nodes = dict(zip(part.column("node").to_pylist(), part.column("text").to_pylist()))
        names = list(nodes)
        links = spanning_links([shingle_set(t, shingle) for t in nodes.values()], similarity)
        return pa.table({side: pa.array([names[pair[k]] for pair in links], pa.binary()) for k, side in enumerate("uv")})
    return work


def _links_between_parts(members: DataFrame, large: DataFrame, links: DataFrame, compare) -> DataFrame:
    """Compare the sets outside the largest class of each large group with all of that group.

    Sets of one class are connected already, so only these pairs can add a link.
    """
    roots = components(links)
    classed = saved(members.join(large, "root").join(
        roots.select("node", F.col("root").alias("class")), "node", "left").withColumn("class", F.coalesce("class", "node")), "classes")
    sizes = classed.groupBy("root", "class").agg(F.sum("n_shingles").alias("size"))
    main = sizes.groupBy("root").agg(F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("total")).select(
        "root", F.col("main.class").alias("main"),
        F.ceil((F.col("total") - F.col("main.size")) / PART_SHINGLES).cast("int").alias("outside")).filter("outside > 0")
    dealt = classed.join(main, "root")
    salt = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    few = dealt.filter("class <> main").select("root", "node", "text", salt(F.col("outside")).alias("i"), every(F.col("parts")).alias("j"))
    all_ = dealt.select("root", "node", "text", every(F.col("outside")).alias("i"), salt(F.col("parts")).alias("j"))
    return few.unionByName(all_).groupBy("root", "i", "j").applyInArrow(compare, "u binary, v binary")


def similar_sets(docs: DataFrame, shingle: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Words are lower-cased (A to Z) and split at white space.  A text with fewer words
    than a shingle is one shingle.  NULL and blank texts have no shingle and are
    linked with nothing.  ``component_id`` is the least id that links lead to, the
    row itself included; a NULL id keeps its row and counts as no id.  ``kept``
    marks the row that bears this id.  Repeated rows get equal results, and other
    columns of ``docs`` are ignored.

    Hashes of shingles have 64 bits and are only compared between two sets at a time;
    whole sets are told apart by 128 bits.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    source = identified(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    rows = saved(source.mapInArrow(
        _describe(shingle), f"doc_id {kind}, row_key long, n_shingles long, node binary, bands array<long>"), "shingles")
    distinct = saved(rows.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")), "sets")

    banded = distinct.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    groups = components(banded.join(shared, "band").select(F.col("node").alias("u"), F.col("first").alias("v")))

    chosen = distinct.select("node", "row_key", "n_shingles").join(groups, "node")
    members = saved(source.select("row_key", "text").join(chosen, "row_key").groupBy("row_key", "node").agg(
        F.first("root").alias("root"), F.first("n_shingles").alias("n_shingles"), F.first("text").alias("text")).drop("row_key"), "members")
    large = saved(members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts")).filter(
        "parts > 1"), "large-groups")
    compare = _compare(shingle, similarity)
    parts = members.join(large, "root", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # The first set of a large group goes to all its parts, so that they are connected if they resemble it.
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    links = saved(parts.select("root", "node", "text", F.explode(
        F.when(F.col("node") == F.col("root"), everywhere).otherwise(own)).alias("part")).groupBy(
            "root", "part").applyInArrow(compare, "u binary, v binary"), "similar")
    if not large.isEmpty():
        links = links.unionByName(_links_between_parts(members, large, links, compare))

    classes = distinct.select("node", "least_id").join(components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    ids = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = classes.join(ids, "root").select("node", "component_id")
    return rows.drop("row_key", "bands").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of similar texts that every document belongs to: five-word shingles, 85 percent in common."""
    return similar_sets(documents(spark, source_dir))
