"""Near duplicates by SimHash fingerprints, found through a Golay code.

Two 64-bit fingerprints that differ in at most three bits agree in one of four
16-bit segments.  The other 48 bits hold two 23-bit words (two bits are left over),
and at least one of these differs in one bit at most.  The binary Golay code covers
all 23-bit words with balls of radius three around 4096 codewords, so the nearest
codeword of either word is within distance four of the other.  Every
fingerprint is therefore filed under its exact segment together with each
codeword within distance four of a word: one or six keys a word, whatever the
errors are.  Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.tables import documents, prepare_workers, saved, slices

SHINGLE_WORDS = 3
#: The key scheme guarantees to find pairs up to this many differing bits.
MAX_DISTANCE = 3
#: Fingerprints under one key that a task compares; larger groups are filed anew.
KEY_LIMIT = 20_000
_GOLAY = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the hashes of all word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for low in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[low:low + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "bits"])
    return work


@functools.lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of all 23-bit words, and per syndrome the errors of weight four at most."""
    syndrome = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        syndrome ^= np.where(syndrome >> bit & 1, _GOLAY << (bit - 11), 0).astype(np.int32)
    errors = np.full((2048, 6), -1, dtype=np.int64)
    filled = np.zeros(2048, dtype=int)
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            s = syndrome[error]
            errors[s, filled[s]] = error
            filled[s] += 1
    return syndrome.astype(np.int16), errors


def _keys(finer: bool):
    """File fingerprints under all their keys; ``finer`` adds one of four exact 12-bit pieces."""
    def keys_of(bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        syndrome, errors = _golay()
        for segment in range(4):
            high = (bits >> np.uint64(16 * segment + 15)) >> np.uint64(1)
            low = bits & np.uint64((1 << 16 * segment) - 1)
            exact = (bits >> np.uint64(16 * segment) & np.uint64(0xFFFF)).astype(np.int64)
            rest = (high << np.uint64(16 * segment) | low).astype(np.int64)
            for half in range(2):
                word = rest >> 23 * half & 0x7FFFFF
                for error in errors[syndrome[word]].T:
                    there = np.flatnonzero(error >= 0)
                    code = (word[there] ^ error[there]) >> 11
                    key = ((segment * 2 + half) << 16 | exact[there]) << 12 | code
                    for piece in range(4) if finer else [None]:
                        yield there, key if piece is None else \
                            ((key << 2 | piece) << 12 | rest[there] >> 12 * piece & 0xFFF) | 1 << 62

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            for there, key in keys_of(bits.view(np.uint64)):
                yield pa.RecordBatch.from_pydict({"key": key, "bits": bits[there]})
    return work


def _links_within(bits: np.ndarray, distance: int) -> tuple[list, list]:
    """A spanning forest of the fingerprints within ``distance`` of each other.

    Each fingerprint reached is compared with those not reached yet, so a dense
    group costs about one comparison per member.
    """
    left, u, v = bits, [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found = left[near]
                u.append(np.full(len(found), at))
                v.append(found)
                queue.extend(found)
                left = left[~near]
    return u, v


def _compare(distance: int):
    """Link fingerprints under the same key; the rows arrive ordered by key."""
    def linked(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        bits = bits.view(np.uint64)
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, sizes = np.append(0, cuts), np.diff(np.concatenate([[0], cuts, [len(keys)]]))
        u, v = [], []
        for step in (1, 2, 3):  # groups of up to four: all pairs at once
            small = np.repeat((sizes <= 4) & (sizes > 1), sizes)
            a = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step])) if len(keys) > step else []
            near = np.bitwise_count(bits[a] ^ bits[np.add(a, step, dtype=int)]) <= distance if len(a) else []
            if len(a):
                u.append(bits[a[near]])
                v.append(bits[a[near] + step])
        for s, n in zip(starts[sizes > 4].tolist(), sizes[sizes > 4].tolist()):
            more = _links_within(bits[s:s + n], distance)
            u += more[0]
            v += more[1]
        join = lambda parts: np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
        return pa.RecordBatch.from_pydict({"u": join(u), "v": join(v)})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            bits = np.concatenate([bits, batch.column("bits").to_numpy()])
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield linked(keys[:cut], bits[:cut])
                keys, bits = keys[cut:], bits[cut:]
        if len(keys):
            yield linked(keys, bits)
    return work


def similar_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``u, v`` that connect all distinct ``bits`` within ``distance`` of each other."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find pairs up to {MAX_DISTANCE} differing bits")
    columns = "key long, bits long"
    filed = prints.mapInArrow(_keys(False), columns)
    large = filed.groupBy("key").count().filter(F.col("count") > KEY_LIMIT).select("key")
    if not large.isEmpty():
        anew = filed.join(large, "key", "left_semi").select("bits").distinct().mapInArrow(_keys(True), columns)
        filed = filed.join(large, "key", "left_anti").unionByName(anew)
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(distance), "u long, v long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Words are lower-cased (A to Z) and split at white space.  Texts shorter than a
    shingle are one shingle; NULL and blank texts have fingerprint zero and
    group like any other.  ``component_id`` is the least id that links of at
    most ``distance`` differing bits lead to, the row itself included; a NULL id
    keeps its row and counts as no id.  Repeated rows get equal results.
    Equal fingerprints are reduced to one before they are compared.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    rows = saved(source.mapInArrow(_fingerprints(shingle), f"doc_id {kind}, bits long"), "fingerprints")
    least = rows.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    roots = components(similar_fingerprints(least.select("bits").repartition("bits"), distance))
    grouped = least.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits"))
    ids = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(ids, "root").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, three differing bits."""
    return near_duplicate_groups(documents(spark, source_dir))
