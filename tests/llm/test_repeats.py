"""Repeated passages and strings against a brute-force count of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from marketlake.llm import paths, repeats
from marketlake.llm.passages import remove_repeated_passages, word_unit
from marketlake.llm.suffixes import previous_factors, remove_repeated_strings, suffix_ranks

from tests.llm.samples import frame, odd_rows


def _expected(sequences, width):
    seen = Counter(tuple(s[i:i + width]) for s in sequences for i in range(len(s) - width + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - width + 1):
            if seen[tuple(s[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append((len(s), sum(gone), [x for x, g in zip(s, gone) if not g]))
    return out


@pytest.mark.parametrize("limit", [4096, 1])  # 1 sends every shared anchor through the aggregation
def test_passages_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", limit)
    want = [(r[0], n, gone, " ".join(kept)) for r, (n, gone, kept) in
            zip(odd_rows(), _expected([(r[1] or "").encode().decode().split() for r in odd_rows()], 35))]
    got = [tuple(r) for r in remove_repeated_passages(frame(spark)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("limit", [4096, 1])
def test_strings_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", limit)
    rows = [r for r in odd_rows() if r[0] != 10]
    want = [(r[0], n, gone, bytes(kept)) for r, (n, gone, kept) in
            zip(rows, _expected([list((r[1] or "").encode()) for r in rows], 200))]
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in
           remove_repeated_strings(frame(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_occurrence_can_stay(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(i, text, "a") for i in range(4)]
    kept = [r.n_removed for r in remove_repeated_passages(frame(spark, rows), keep_first=True).collect()]
    assert sorted(kept) == [0, 50, 50, 50]


def test_colliding_hashes_of_different_texts_stay_apart(spark):
    # Made-up runs with one content hash: only the two with equal anchor and length are copies.
    runs = spark.createDataFrame(
        [(7, 1, 10, (3 << 20) | 5, 8), (7, 1, 11, (9 << 20) | 5, 8), (7, 2, 12, 5, 0), (7, 1, 13, 6, 0)],
        "content long, anchor long, row_key long, span long, following long")
    got = {(r.anchor, r.n): (r.copies, r.row_key, r.steady) for r in repeats.distinct_runs(runs).collect()}
    assert got == {(1, 5): (2, 10, True), (2, 5): (1, 12, False), (1, 6): (1, 13, False)}


def test_runs_join_to_a_path_until_the_graph_branches(spark):
    # Made-up runs of one text: 1 to 3 always follow each other, 4 has more copies, 5 comes after a gap.
    rows = [(1, 2, True, 0, 4), (2, 2, True, 4, 3), (3, 2, True, 7, 5), (4, 3, True, 12, 2), (5, 3, False, 20, 6)]
    runs = spark.createDataFrame([(c, 0, n, copies, 1, (start << 20) | n, steady) for c, copies, steady, start, n in rows],
                                 "content long, anchor long, n long, copies long, row_key long, span long, steady boolean")
    assert sorted((r.content, r.windows) for r in paths.compact(runs).collect()) == [(1, 12), (4, 2), (5, 6)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_claimed_copies_are_read_where_they_stand(spark, keep_first):
    texts = spark.createDataFrame([(1, "a b c d"), (2, "x b  c y"), (3, "p q r s")], "row_key long, text string")
    # Made-up claim, as if hashes had collided: the second and third word of all three texts are copies.
    claims = spark.createDataFrame([(k, (1 << 20) | 1) for k in (1, 2, 3)], "row_key long, span long")
    got = paths.confirmed(texts, claims, word_unit(2).cut, 2, keep_first)
    assert sorted(r.row_key for r in got.collect()) == ([2] if keep_first else [1, 2])


def test_empty_tables(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
    assert remove_repeated_strings(frame(spark, [])).count() == 0


def test_suffix_ranks_sort_like_the_suffixes():
    data = b"abracadabra abracadabra"
    depth, rank = suffix_ranks(np.frombuffer(data, np.uint8), 5)[-1]
    assert depth == 5
    prefixes = [data[i:i + 5].ljust(5, b"\0") for i in range(len(data))]
    assert np.array_equal(rank, np.unique(prefixes, return_inverse=True)[1])


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_previous_factors_match_brute_force(letters):
    data = np.random.default_rng(letters).integers(97, 97 + letters, 400, dtype=np.uint8)
    text, levels = data.tobytes() + bytes(range(32)), [8, 16, 20]
    starts = np.flatnonzero(np.random.default_rng(9).random(400) < 0.7)
    length, source = previous_factors(suffix_ranks(np.frombuffer(text, np.uint8), 20), starts)
    for i, start in enumerate(starts):
        def shared(j):
            return max((d for d in levels if text[start:start + d] == text[starts[j]:starts[j] + d]), default=0)
        assert length[i] == max(map(shared, range(i)), default=0)
        assert source[i] < i and (source[i] < 0 or shared(source[i]) == length[i])
