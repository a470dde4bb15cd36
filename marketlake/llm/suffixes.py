"""Remove long byte strings that a collection holds more than once.

Stretches that share an anchor are brought together (see ``repeats``), one copy of each.  Each
task sorts their suffixes and derives the longest previous factors: how much of what begins at
a place has begun at an earlier one.  A string is a later copy if its factor has ``width``
bytes, and what it was copied from is the first.  Further copies of whole stretches need no sort;
their bytes are compared where they stand (see ``paths``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.repeats import Unit, byte_symbols, covered, repeated_spans
from marketlake.llm.tables import documents, identified, prepare_workers

#: Bytes in a string that counts as repeated.
STRING_BYTES = 200


def suffix_ranks(data: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first bytes, for growing numbers of bytes up to ``depth``.

    Equal prefixes tie.  The known depth doubles with each sort; the last step overlaps so as to
    end exactly at ``depth``.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    known = min(8, depth)
    key = np.zeros(len(data), dtype=np.uint64)
    for i in range(known):
        key = (key << np.uint64(8)) | padded[i:i + len(data)]
    rank = np.unique(key, return_inverse=True)[1]
    levels = [(known, rank)]
    while known < depth:
        step = min(known, depth - known)
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        known += step
        levels.append((known, rank))
    return levels


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest place before it with a smaller value, or -1.

    Each place starts from its neighbour and jumps on to what that one has found, all at once.
    """
    found = np.arange(len(values)) - 1
    open_ = np.arange(1, len(values))
    while len(open_):
        open_ = open_[values[found[open_]] > values[open_]]
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] >= 0]
    return found


def previous_factors(levels: list[tuple[int, np.ndarray]], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending ``starts``: how long a match begins at an earlier one, and at which.

    Of all earlier suffixes, the one that shares most with a suffix is its nearest neighbour with
    a smaller position in suffix order, on one side or the other.  Lengths are known as far as the
    suffixes are sorted, in the steps of ``levels``; without a match the length is 0.  Both results
    count within ``starts``.
    """
    order = np.argsort(levels[-1][1][starts], kind="stable")
    before = nearest_smaller(order)
    after = len(order) - 1 - nearest_smaller(order[::-1])[::-1]
    length, source = np.zeros(len(order), dtype=np.int64), np.full(len(order), -1)
    for side in (before, after):
        at = np.flatnonzero((side >= 0) & (side < len(order)))
        here, there = order[at], order[side[at]]
        shared = np.zeros(len(at), dtype=np.int64)
        for depth, rank in levels:
            shared[rank[starts[here]] == rank[starts[there]]] = depth
        longer = shared > length[here]
        length[here[longer]], source[here[longer]] = shared[longer], there[longer]
    return length, source


def _stretches(width: int):
    def payload(data: bytes, _: np.ndarray, start: np.ndarray, n: np.ndarray) -> list[bytes]:
        return [data[s:s + k + width - 1] for s, k in zip(start.tolist(), n.tolist())]
    return payload


def _repeated(width: int):
    def matches(payloads: list[bytes], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        levels = suffix_ranks(np.frombuffer(b"".join(payloads), dtype=np.uint8), width)
        first = np.cumsum([0, *map(len, payloads[:-1])])
        length, source = previous_factors(
            levels, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n))
        earlier = length >= width
        hit = earlier.copy()
        hit[source[earlier]] = True
        return hit, earlier
    return matches


def _cut_bytes(text: bytes) -> Callable[[int, int], bytes]:
    return lambda start, end: text[start:end]


def byte_unit(width: int) -> Unit:
    return Unit(byte_symbols, width, max(1, width // 3), _stretches(width), _repeated(width), _cut_bytes)


def _strip(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                   batch.column("spans").to_pylist()):
                data = text or b""
                total.append(len(data))
                if not spans:
                    removed.append(0)
                    runs.append(0)
                    kept.append(data)
                    continue
                gone = covered(len(data), spans, width)
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (total, removed, runs)),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])
    return work


def remove_repeated_strings(docs: DataFrame, width: int = STRING_BYTES, keep_first: bool = False,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's UTF-8 bytes without the strings found anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_bytes``, one row per
    input row.  A byte goes if any string of ``width`` bytes around it also
    starts elsewhere in the collection, the same text included; with
    ``keep_first`` one occurrence of each string stays.  ``n_spans`` counts the
    unbroken stretches removed.  Cuts may fall inside a character, so the rest is
    binary.  NULL counts as empty, a repeated row as another text; other columns
    are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = identified(docs, id_col, text_col)
    spans = repeated_spans(texts, byte_unit(width), keep_first)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _strip(width), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats strings of 200 bytes, and a digest of the rest."""
    return remove_repeated_strings(documents(spark, source_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept_bytes"), 256).alias("kept_sha256"))
