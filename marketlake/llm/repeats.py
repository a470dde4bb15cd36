"""Which stretches of text occur more than once in a collection, exactly.

Both passages of words and strings of bytes are found the same way:

1. every text is described by its runs of windows (see ``windows``), one row per
   run, and runs with equal content are counted with map-side aggregation, so a
   text copied a million times costs one row per run and task;
2. all windows of a run seen twice are repeated.  Such runs are compacted into long paths,
   which are compared symbol by symbol where they stand in the texts (see ``paths``);
3. runs that merely share an anchor with another, different run are the edges of
   copied stretches.  One occurrence of each is looked at window by window, in
   tasks that hold whole anchor groups.  Groups beyond ``GROUP_LIMIT`` runs are
   compared through an ordinary aggregation over window hashes instead, which
   has no largest group;
4. the spans are gathered per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.paths import LENGTH_BITS, compact, confirmed
from marketlake.llm.tables import saved, slices
from marketlake.llm.windows import Rolling, runs

#: Distinct runs of one anchor that a single task may hold together.
GROUP_LIMIT = 4096
_LENGTH = f"span & {(1 << LENGTH_BITS) - 1}"
_BYTE_SYMBOLS = np.random.default_rng(11).integers(0, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_symbols(data: bytes) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in data.split()], dtype=np.uint64)


def byte_symbols(data: bytes) -> np.ndarray:
    return _BYTE_SYMBOLS[np.frombuffer(data, dtype=np.uint8)]


@dataclass(frozen=True)
class Unit:
    """What a text is a sequence of, and how long a repeated stretch must be.

    ``payload`` turns the symbols or bytes of one run into what ``matches``
    compares; ``matches`` gets runs that may share windows and returns, for
    each window in order, whether another equals it and whether an earlier does.
    ``cut`` prepares a text for reading the bytes between two of its symbols.
    """

    symbols: Callable[[bytes], np.ndarray]
    width: int
    anchor: int
    payload: Callable[[bytes, np.ndarray, np.ndarray, np.ndarray], list[bytes]]
    matches: Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]
    cut: Callable[[bytes], Callable[[int, int], bytes]]


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def _pack(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << LENGTH_BITS) | n.astype(np.int64)


def unpack(span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return span >> LENGTH_BITS, span & ((1 << LENGTH_BITS) - 1)


def _describe(unit: Unit):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                symbols = [unit.symbols(t) for t in _texts(batch, "text")]
                keys = batch.column("row_key").to_numpy()
                ends = np.cumsum([len(s) for s in symbols])
                if not len(ends) or not ends[-1]:
                    continue
                starts = np.concatenate([[0], ends[:-1]])
                for anchor, content, start, n in runs(np.concatenate(symbols), ends, unit.width, unit.anchor):
                    row = np.searchsorted(ends, start, side="right")
                    following = np.zeros(len(n), dtype=np.int64)
                    following[:-1] = np.where((start[:-1] + n[:-1] == start[1:]) & (row[:-1] == row[1:]), content[1:], 0)
                    yield pa.RecordBatch.from_pydict({
                        "content": content, "anchor": anchor, "row_key": keys[row],
                        "span": _pack(start - starts[row], n), "following": following})
    return work


def _open_runs(unit: Unit):
    """For the wanted spans of each text: what tells their windows apart."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted").to_pylist()
            keys = batch.column("row_key").to_pylist()
            for data, key, rows in zip(_texts(batch, "text"), keys, wanted):
                span = np.array([r["span"] for r in rows], dtype=np.int64)
                start, n = unpack(span)
                payload = unit.payload(data, unit.symbols(data), start, n)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array([r["anchor"] for r in rows], pa.int64()),
                    "row_key": pa.array([key] * len(rows), pa.int64()), "span": span,
                    "copies": pa.array([r["copies"] for r in rows], pa.int64()),
                    "payload": pa.array(payload, pa.binary())})
    return work


def _spans(keys, spans, copies, hit: np.ndarray, earlier: np.ndarray, keep_first: bool) -> pa.RecordBatch:
    """Stretches of matching windows, as spans of their texts."""
    start, n = unpack(spans)
    owner = np.repeat(np.arange(len(n)), n)
    position = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + start[owner]
    chosen = np.flatnonzero(earlier if keep_first else hit & (copies[owner] == 1))
    owner, position = owner[chosen], position[chosen]
    new = np.ones(len(chosen), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (position[1:] != position[:-1] + 1)
    at = np.flatnonzero(new)
    return pa.RecordBatch.from_pydict({
        "row_key": keys[owner[at]], "span": _pack(position[at], np.diff(np.append(at, len(chosen))))})


def _settle(unit: Unit, keep_first: bool, limit: int = 1 << 19):
    """Compare the runs of each anchor; the rows arrive ordered by anchor."""
    def settle(table: pa.Table) -> pa.RecordBatch:
        spans = table.column("span").to_numpy()
        hit, earlier = unit.matches(table.column("payload").to_pylist(), unpack(spans)[1])
        return _spans(table.column("row_key").to_numpy(), spans, table.column("copies").to_numpy(),
                      hit, earlier, keep_first)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for whole in batches:
            for batch in slices(whole, 4, limit):
                held.append(batch)
                if sum(b.nbytes for b in held) < limit:
                    continue
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield settle(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield settle(pa.Table.from_batches(held))
    return work


def _window_rows(unit: Unit):
    """One row per window, for anchor groups too large for one task."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, key, rows in zip(_texts(batch, "text"), batch.column("row_key").to_pylist(),
                                       batch.column("wanted").to_pylist()):
                symbols = unit.symbols(data)
                for r in rows:
                    start, n = (int(x) for x in unpack(np.int64(r["span"])))
                    hashes = Rolling(symbols[start:start + n + unit.width - 1]).all_of(unit.width)
                    yield pa.RecordBatch.from_pydict({
                        "window": hashes.astype(np.int64), "anchor": np.full(n, r["anchor"]), "row_key": np.full(n, key),
                        "span": _pack(np.arange(start, start + n), np.ones(n)),
                        "copies": np.full(n, r["copies"])})
    return work


def _of_their_texts(texts: DataFrame, runs_: DataFrame) -> DataFrame:
    """The texts that hold the given runs, each with a list of them.

    All columns of ``texts`` stay, so that Spark can shuffle the texts once for
    this and for the caller's own join on ``row_key``.
    """
    return texts.join(runs_.groupBy("row_key").agg(
        F.collect_list(F.struct("anchor", "span", "copies")).alias("wanted")), "row_key")


def distinct_runs(found: DataFrame) -> DataFrame:
    """One row per different run: its number of copies, where the first begins, and whether all go on alike.

    Runs are equal if their anchors, their lengths and the hashes of their content agree.
    ``following`` is the content of the next run in the text, or 0 where none follows.
    """
    return found.groupBy("content", "anchor", F.expr(_LENGTH).alias("n")).agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "span")).alias("first"),
        F.min("following").alias("least"), F.max("following").alias("most")).select(
        "content", "anchor", "n", "copies", "first.*",
        F.expr("copies > 1 and least = most and least <> 0").alias("steady"))


def repeated_spans(texts: DataFrame, unit: Unit, keep_first: bool = False) -> DataFrame:
    """``row_key`` and ``spans``: the repeated windows of every text that has any.

    ``texts`` comes from ``tables.identified``.  A span packs its first window
    and its number of windows (``unpack``).  With ``keep_first`` the first
    occurrence of each window, in the order of row key and position, is spared.
    """
    found = texts.select("row_key", "text").mapInArrow(
        _describe(unit), "content long, anchor long, row_key long, span long, following long")
    distinct = saved(distinct_runs(found), "runs")

    paths = compact(distinct.filter("copies > 1"))
    places = found.withColumn("n", F.expr(_LENGTH)).join(paths, ["content", "anchor", "n"]).select(
        "row_key", F.expr("span - n + windows").alias("span"))
    spans = confirmed(texts, places, unit.cut, unit.width, keep_first)

    shared = distinct.groupBy("anchor").agg(F.count("*").alias("runs")).filter("runs > 1")
    open_runs = saved(distinct.select("anchor", "copies", "row_key", "span").join(shared, "anchor"), "open-runs")
    settled = _of_their_texts(texts, open_runs.filter(F.col("runs") <= GROUP_LIMIT)).mapInArrow(
        _open_runs(unit), "anchor long, row_key long, span long, copies long, payload binary"
    ).repartition("anchor").sortWithinPartitions("anchor", "row_key", "span").mapInArrow(
        _settle(unit, keep_first), "row_key long, span long")
    spans = spans.unionByName(settled)

    crowded = open_runs.filter(F.col("runs") > GROUP_LIMIT)
    if not crowded.isEmpty():
        windows = _of_their_texts(texts, crowded).mapInArrow(
            _window_rows(unit), "window long, anchor long, row_key long, span long, copies long")
        twice = windows.groupBy("window", "anchor").agg(
            F.count("*").alias("places"), F.min(F.struct("row_key", "span")).alias("first")).filter("places > 1")
        spans = spans.unionByName(windows.join(twice, ["window", "anchor"]).filter(
            "struct(row_key, span) <> first" if keep_first else "copies = 1").select("row_key", "span"))
    # Repeated rows share a key and all name the same spans.
    return spans.groupBy("row_key").agg(F.collect_set("span").alias("spans"))


def covered(length: int, spans: list[int] | None, width: int) -> np.ndarray:
    """Which of ``length`` symbols lie in one of the windows that ``spans`` name."""
    if not spans:
        return np.zeros(length, dtype=bool)
    start, n = unpack(np.array(spans, dtype=np.int64))
    change = np.bincount(start, minlength=length + 1) - np.bincount(start + n + width - 1, minlength=length + 1)
    return np.cumsum(change[:length]) > 0
