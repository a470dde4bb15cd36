"""Vector codes against a plain search for the nearest entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from marketlake.llm import quantization

KIND = "vec_id long, embedding array<float>, label int, vector string, code string"


def _plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by the definition, one number at a time."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    code = lambda p, part: min(range(len(books[p])), key=lambda e: (far(part, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            near = {}
            for v in cut.values():
                near.setdefault(code(p, v[p]), []).append(v[p])
            for e, members in near.items():
                books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    codes = {i: [code(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
    return codes, {i: sum(far(cut[i][p], books[p][c]) for p, c in enumerate(code)) for i, code in codes.items()}, books


@pytest.mark.parametrize("size", [1.0, 3e4])  # the larger ones need more than 64 bits on the way
def test_codes_match_a_plain_search(spark, size):
    rng = random.Random(7)
    rows = [(i, [rng.choice([-1, -0.5, 0.25, rng.gauss(0, 1)]) * size for _ in range(24)], i % 3 or None, "x", "y") for i in range(200)]
    odd = [(-1, None, 1, "x", "y"), (-2, [float("nan")] * 24, 1, "x", "y"), (-3, [None] * 24, 1, "x", "y"),
           (-4, [math.inf] * 24, 1, "x", "y"), (-5, [], 1, "x", "y"), (-6, [1.0], 1, "x", "y"), (-7, [3e38] * 24, 1, "x", "y")]
    whole = quantization.whole_vectors(spark.createDataFrame(rows + odd, KIND))
    books = quantization.fit_codebooks(whole, parts=4, entries=5, rounds=3)
    want = _plain({i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v, *_ in rows}, 4, 5, 3)
    assert books.tolist() == want[2]
    coded = quantization.encode(whole, books)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {i: (want[0][i], want[1][i]) for i in want[0]}
    back = {r.vec_id: r.vector for r in quantization.decode(coded, books, 24).collect()}
    assert np.allclose(back[3], [x / 4096 for p, c in enumerate(want[0][3]) for x in want[2][p][c]])


def test_no_vectors(spark):
    rows = quantization.whole_vectors(spark.createDataFrame([(1, None, 1, "x", "y")], KIND))
    assert quantization.encode(rows, quantization.fit_codebooks(rows)).count() == 0


def test_repeated_rows_and_a_width_that_needs_padding(spark):
    rows = [(i // 2, [float(i % 7), 1.0, -float(i % 3), 0.5, float(i % 5)], None, "x", "y") for i in range(40)] * 2
    whole = quantization.whole_vectors(spark.createDataFrame(rows, KIND), scale=10)
    books = quantization.fit_codebooks(whole, parts=2, entries=4, rounds=2)
    assert books.shape == (2, 4, 3) and quantization.encode(whole, books).count() == 80


def test_the_transform_keeps_distances():
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 50, 6))
    assert np.array_equal(((quantization.transform(a) - quantization.transform(b)) ** 2).sum(axis=1), 8 * ((a - b) ** 2).sum(axis=1))
    changes = (np.diff(quantization.walsh(16)) != 0).sum(axis=1)
    assert changes.tolist() == list(range(16))
