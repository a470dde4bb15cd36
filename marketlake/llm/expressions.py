"""Building blocks for text measures that run as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.tables import SPACE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of anything but white space; an empty array for NULL and blank text."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(bare) > 0, F.split(bare, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    one = F.lit(f"[{characters}]")
    return F.when(F.regexp_like(text, one), F.regexp_count(text, one)).otherwise(F.lit(0))


def _positions_of_repeats(w: Column, n: int) -> Column:
    """Starts of the ``n``-word windows that occur twice or more in the words ``w``.

    Each window is one long: its hash shifted left by the bits that its position
    takes, plus the position.  Sorted, equal windows are neighbours.
    """
    last = F.size(w) - n
    bits = F.greatest(F.ceil(F.log2(F.size(w) + 1)), F.lit(1)).cast("int")

    def found(shift: Column) -> Column:
        packed = F.transform(F.sequence(F.lit(0), last), lambda i: F.call_function(
            "shiftleft", F.xxhash64(*(F.get(w, i + k) for k in range(n))), shift).bitwiseOR(i.cast("long")))
        high = lambda x: F.call_function("shiftright", x, shift)
        return let(F.sort_array(packed), lambda s: F.transform(
            F.filter(s, lambda x, i: F.coalesce(high(x) == high(F.get(s, i + 1)), F.lit(False))
                     | F.coalesce(high(x) == high(F.get(s, i - 1)), F.lit(False))),
            lambda x: x - F.call_function("shiftleft", high(x), shift)))
    return F.when(last >= 0, let(bits, found)).otherwise(F.array().cast("array<bigint>"))


def words_in_repeats(w: Column, n: int) -> Column:
    """How many words lie in an ``n``-word window that occurs twice or more."""
    def shifted(k: int) -> Callable[[Column], Column]:
        return lambda x: x + k

    def covered(starts: Column) -> Column:
        return F.size(reduce(F.array_union, [F.transform(starts, shifted(k)) for k in range(n)]))
    return F.when(F.size(w) > n, let(_positions_of_repeats(w, n), covered)).otherwise(F.lit(0))


def places(text: Column, pattern: Column) -> Column:
    """Where a regular expression matches: an array of ``start, stop, found``.

    Positions count characters (code points) from 0; ``stop`` is exclusive.
    """
    kind = "array<struct<start:int,stop:int,found:string>>"
    parts = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"), F.split(text, pattern).alias("gaps"))

    def walk(x: Column) -> Column:
        def step(seen: Column, i: Column) -> Column:
            start = seen.at + F.length(F.get(x.gaps, i))
            stop = start + F.length(F.get(x.hits, i))
            return F.struct(F.array_append(seen.spans, F.struct(
                start.alias("start"), stop.alias("stop"), F.get(x.hits, i).alias("found"))).cast(kind).alias("spans"),
                stop.alias("at"))
        return F.when(F.size(x.hits) > 0, F.aggregate(
            F.sequence(F.lit(0), F.size(x.hits) - 1), F.struct(F.array().cast(kind).alias("spans"), F.lit(0).alias("at")),
            step, lambda seen: seen.spans)).otherwise(F.array().cast(kind))
    return let(parts, walk)
