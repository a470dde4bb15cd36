"""Periodic runs: stretches of a text that repeat the same words over and over.

A run with period ``q`` is a maximal stretch in which words ``q`` places apart are
equal.  Runs are found per text by block convolution:

1. At each scale ``B`` (a power of two) the words are cut into blocks of ``B``.  A run
   whose period lies between ``2B`` and ``4B`` holds a whole block and its copy one
   period later.
2. For all distances in a following window at once, the squared differences between
   the block and the words there are added up by a number-theoretic transform, in
   whole numbers modulo a prime.  A distance without a mismatch has the sum zero.
3. Each such distance is a seed: the words themselves are compared at that distance,
   as far as they agree on either side.

Only blocks whose words all come back soon enough are transformed, and blocks deep
inside a run known from a smaller scale are passed over, as they can only find it again.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import prepare_workers, slices

MIN_LENGTH = 12
#: 15 * 2**27 + 1: transforms of up to 2**27 words, and products fit 64 bits.
PRIME, _ROOT = 2013265921, 31
#: Numbers that are transformed at once.
_CHUNK = 1 << 21


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // PRIME * PRIME


@functools.lru_cache(maxsize=64)
def _twiddles(n: int, inverse: bool) -> np.ndarray:
    root = pow(_ROOT, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(max(1, n // 2), dtype=np.int64)
    filled = 1
    while filled < len(out):  # powers by doubling
        out[filled:2 * filled] = out[:filled] * pow(root, filled, PRIME) % PRIME
        filled *= 2
    return out


def _transformed(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; a row's length is a power of two.

    Each step halves the transforms and keeps them side by side, so that the last
    axis stays long; the result comes out in natural order.
    """
    rows, n = x.shape
    x = x.reshape(rows, n, 1)
    while x.shape[1] > 1:
        half = x.shape[1] // 2
        a, b = x[:, :half], x[:, half:]
        w = _twiddles(2 * half, inverse)[None, :, None]
        x = np.stack([_mod(a + b), _mod((a - b + PRIME) * w)], axis=2).reshape(rows, half, -1)
    return x.reshape(rows, n)


def _matches(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances ``offset`` to ``offset + size`` at which no word of the block differs."""
    found = []
    inverse = pow(2 * size, -1, PRIME)
    step = max(1, _CHUNK // (2 * size))
    for low in range(0, len(starts), step):
        at = starts[low:low + step]
        block = np.zeros((len(at), 2 * size), dtype=np.int64)
        block[:, -np.arange(size)] = values[at[:, None] + np.arange(size)]  # reversed, so that it slides along
        window = values[at[:, None] + offset + np.arange(2 * size)]
        product = _transformed(_mod(_transformed(block) * _transformed(window)), inverse=True)[:, :size + 1]
        there = at[:, None] + offset + np.arange(size + 1)
        total = (squares[at + size] - squares[at])[:, None] + squares[there + size] - squares[there]
        row, distance = np.nonzero(_mod(total - 2 * _mod(product * inverse)) == 0)
        found.append((at[row], distance + offset))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def periodic_runs(texts: list[list], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """``start, length, period`` of every run of each text, by start and then period.

    A text is a list of words.  A run has at least ``min_length`` words and at
    least twice its period, which is the smallest one that fits.  The texts are
    searched together, with a number that no word has between them.
    """
    index: dict = {}
    ends = np.cumsum([len(words) + 1 for words in texts], dtype=np.int64)
    ids = np.fromiter((index.setdefault(w, len(index)) for k, words in enumerate(texts) for w in chain(words, [k])),
                      np.int64, int(ends[-1]) if len(texts) else 0)
    n, longest = len(ids), max(map(len, texts), default=0)
    order = np.argsort(ids, kind="stable")
    again = np.full(n, n, dtype=np.int64)  # how far on the same word comes back
    same = ids[order[1:]] == ids[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]

    runs: dict[tuple[int, int], int] = {}
    size = 1
    while longest >= max(2, min_length) and (size == 1 or 2 * size <= max(longest // 2, min_length - 1)):
        wanted = np.arange(1, min(4 * size - 1, longest // 2) + 1)
        reach = np.maximum(wanted, min_length - wanted)
        wanted = wanted[(reach >= (2 * size if size > 1 else 1)) & (reach < 4 * size)]
        if len(wanted):
            soon = np.concatenate([[0], np.cumsum(again <= wanted[-1])])
            starts = np.arange(0, n - size, size)
            starts = starts[soon[starts + size] - soon[starts] == size]
            starts = starts[~_inside(starts, wanted[-1] + size, [r for r, period in runs.items() if period <= size])]
            if len(starts):
                _extend(ids, ends, starts, size, wanted, min_length, runs)
        size *= 2
    found = np.array(sorted((begin, period, end) for (begin, end), period in runs.items()), dtype=np.int64).reshape(-1, 3)
    begin, period, end = found.T
    cuts = np.searchsorted(begin, ends)
    owner = np.searchsorted(ends, begin, "right")
    rows = np.stack([begin - np.concatenate([[0], ends])[owner], end - begin, period], axis=1)
    return [rows[a:b] for a, b in zip([0, *cuts[:-1]], cuts)]


def _inside(starts: np.ndarray, length: int, runs: list[tuple[int, int]]) -> np.ndarray:
    """Whether the ``length`` words from each start lie in one of the runs."""
    if not runs:
        return np.zeros(len(starts), dtype=bool)
    begin, end = np.array(sorted(runs)).T
    at = np.searchsorted(begin, starts, "right") - 1
    return (at >= 0) & (np.maximum.accumulate(end)[at] >= starts + length)


def _extend(ids: np.ndarray, ends: np.ndarray, starts: np.ndarray, size: int, wanted: np.ndarray,
            min_length: int, runs: dict) -> None:
    """Find the seeds of one scale and add the runs that they lie in."""
    # Past the end come numbers that no word has.
    values = np.concatenate([ids + 1, np.full(5 * size + 1, len(ids) + 1)])
    squares = np.concatenate([[0], np.cumsum(_mod(values * values))])
    seeds = [_matches(values, squares, starts, size, offset) for offset in sorted({int(d) // size * size for d in wanted})]
    place, distance = (np.concatenate(x) for x in zip(*seeds))
    text = np.searchsorted(ends, place, "right")
    good = (distance >= wanted[0]) & np.isin(distance, wanted) & (place + distance + size <= ends[text])
    seeds = np.unique(np.stack([text, distance, place], axis=1)[good], axis=0)
    cuts = np.flatnonzero((np.diff(seeds[:, :2], axis=0) != 0).any(axis=1)) + 1
    for group in np.split(seeds, cuts) if len(seeds) else []:
        k, period = group[0, :2].tolist()
        low = int(ends[k - 1]) if k else 0
        words = ids[low:ends[k] - 1]
        differ = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
        gap = np.unique(np.searchsorted(differ, group[:, 2] - low))
        for b, e in zip((differ[gap - 1] + 1 + low).tolist(), (differ[gap] + period + low).tolist()):
            if e - b >= max(min_length, 2 * period):
                runs[b, e] = min(period, runs.get((b, e), period))


def collapsed(words: list, runs: np.ndarray) -> list:
    """The words without the repetitions: of each run only its first period stays, if no other run drops it."""
    if not len(runs):
        return words
    start, length, period = runs.T
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _work(min_length: int, column: int = 1):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, column):
                texts = [(text or "").encode().split() for text in batch.column(column).to_pylist()]
                runs = periodic_runs(texts, min_length)
                found = [[dict(zip(("start", "length", "period"), r)) for r in rows.tolist()] for rows in runs]
                short = [b" ".join(collapsed(words, rows)).decode() for words, rows in zip(texts, runs)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:column], pa.array(found, kind), pa.array(short, pa.string())],
                    [*batch.schema.names[:column], "runs", "collapsed"])
    return work


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row.

    ``runs`` lists ``start, length, period`` in words, by start and then period.
    ``collapsed`` is the text without the repetitions, its words joined by one
    space.  NULL and blank texts have no runs and collapse to an empty text.
    Repeated rows get equal results; other columns of ``docs`` are ignored.  Every text
    is handled by itself, so no rows are shuffled.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_work(min_length), f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def longest_run(runs: str = "runs") -> Column:
    """The run with the greatest length, then the smallest start and period; NULL if there is none."""
    ranked = F.transform(runs, lambda r: F.struct(-r.length, r.start, r.period, r.alias("run")))
    return F.array_min(ranked)["run"]
