"""Content-defined runs of fixed-length windows over long symbol sequences.

Finding every window of ``width`` symbols that occurs twice in a corpus would
need one row per window.  Instead each window is assigned to its *anchor*: the
leftmost occurrence of the smallest ``k``-symbol hash inside it.  Equal windows
have equal anchors at equal offsets, whatever surrounds them.  Neighbouring
windows with one anchor form a run, which is described by a single row:

* ``anchor``  the hash of the anchor, shared by all runs that could hold an
  equal window,
* ``content`` a hash over all symbols the run covers,
* ``start``, ``n``  its first window and how many windows it has.

Runs with equal ``(anchor, content, n)`` are copies of each other, so copied
text costs one row per about ``(width - k) / 2`` symbols.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

#: Symbols handled at once; bounds the memory of a task, not the text length.
CHUNK = 1 << 19
_POSITION_BITS = 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Hashes of arbitrary slices of a symbol sequence in constant time each."""

    def __init__(self, symbols: np.ndarray):
        power, self._inverse = _powers(CHUNK * 2)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * power[:len(symbols)], out=self._sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def all_of(self, length: int) -> np.ndarray:
        """The hash of every slice of ``length`` symbols."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:len(values) - width + 1], out[width - span:]) if width > span else out


def runs(symbols: np.ndarray, ends: np.ndarray, width: int, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(anchor, content, start, n)`` arrays for a sequence of documents.

    ``symbols`` holds the documents' 64-bit symbols one after another and
    ``ends`` the position after each document's last symbol.  ``start`` counts
    from the beginning of ``symbols``.  No window crosses a document's end.
    """
    starts = np.concatenate([[0], ends[:-1]])
    last = ends - width + 1
    keep = last > starts
    starts, last = starts[keep], last[keep]
    for low in range(0, len(symbols), CHUNK):
        part = symbols[low:low + CHUNK + width - 1]
        windows = min(CHUNK, len(part) - width + 1)
        if windows <= 0:
            return
        first = np.clip(starts - low, 0, windows)
        until = np.clip(last - low, 0, windows)
        change = np.bincount(first, minlength=windows + 1) - np.bincount(until, minlength=windows + 1)
        valid = np.cumsum(change[:windows]) > 0
        if not valid.any():
            continue
        hashes = Rolling(part)
        grams = hashes.all_of(k)
        keys = ((grams >> np.uint64(_POSITION_BITS)) << np.uint64(_POSITION_BITS)) \
            | np.arange(len(grams), dtype=np.uint64)
        least = _sliding_minimum(keys, width - k + 1)[:windows]
        new = np.ones(windows, dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
        new[first[first < windows]] = True
        at = np.flatnonzero(new)
        n = np.diff(np.append(at, windows))
        good = valid[at]
        at, n = at[good], n[good]
        anchor = (least[at] >> np.uint64(_POSITION_BITS)).astype(np.int64)
        yield anchor, hashes.slices(at, at + n + width - 1).astype(np.int64), at + low, n
