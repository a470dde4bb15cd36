"""Periodic runs against the definition, word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import periods

from tests.llm.samples import frame, odd_rows, words


def _plain(text, min_length):
    """Every maximal stretch with its smallest period, by trying all periods."""
    n, found = len(text), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            if text[i] != text[i + q]:
                i += 1
                continue
            start = i
            while i < n - q and text[i] == text[i + q]:
                i += 1
            if i - start + q >= max(min_length, 2 * q):
                found.setdefault((start, i + q), q)
    return sorted((s, e - s, q) for (s, e), q in found.items())


@pytest.mark.parametrize("min_length", [12, 2, 5, 40])
def test_runs_match_the_definition(min_length):
    rng = random.Random(min_length)
    texts = [[], ["a"], ["a"] * 12, ["a"] * 11, ["a"] * 500, list("abaababaabaababaababaabaababaabaab") * 3]
    for _ in range(150):
        part = lambda n: [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, n))]
        texts.append(part(30) * rng.randint(1, 5) + part(20) + part(70) * rng.randint(1, 4) + part(9) * rng.randint(1, 30))
    texts += [words(i, 40) + words(i + 1, 150) * 3 + words(i + 1, 150)[:37] for i in range(5)]
    got = [list(map(tuple, r.tolist())) for r in periods.periodic_runs(texts, min_length)]
    assert got == [sorted(_plain(t, min_length), key=lambda r: (r[0], r[2])) for t in texts]


def test_the_transform_multiplies():
    a, b = np.random.default_rng(1).integers(0, periods.PRIME, (2, 3, 16))
    product = periods._transformed(periods._transformed(a) * periods._transformed(b) % periods.PRIME, inverse=True)
    want = [[sum(int(x[i]) * int(y[(k - i) % 16]) for i in range(16)) * 16 % periods.PRIME for k in range(16)] for x, y in zip(a, b)]
    assert product.tolist() == want


def test_texts_lose_their_repetitions(spark):
    song = " ".join(["before", *words(8, 20) * 4, "after"])
    rows = odd_rows() + [(50, song, "a")]
    got = periods.find_periodic_runs(frame(spark, rows)).withColumn("longest", periods.longest_run())
    by_id = {r.doc_id: r for r in got.collect()}
    assert by_id[50].collapsed == " ".join(["before", *words(8, 20), "after"])
    assert tuple(by_id[50].longest) == (1, 80, 20) and len(by_id) == len({r[0] for r in rows})
    assert by_id[9].collapsed == "Äé😀" and by_id[1].runs == by_id[2].runs == by_id[3].runs == [] and by_id[1].longest is None
    assert by_id[1].collapsed == ""
    assert periods.find_periodic_runs(frame(spark, [])).filter(F.size("runs") > 0).count() == 0
