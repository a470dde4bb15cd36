"""Classes of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from marketlake.llm import minhash

from tests.llm.samples import frame, odd_rows, words


def _classes(rows):
    """The least id of each class, from all pairs of plain sets."""
    sets = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    alike = {i: [j for j in sets if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])] for i in sets}
    while True:
        new = {i: min([root[j] for j in alike[i]] + [root[i]]) for i in sets}
        if new == root:
            return {i: (len(sets[i]), root[i]) for i in sets}
        root = new


def _edited(seed: int, text: list[str], n: int) -> str:
    rng = random.Random(seed)
    out = list(text)
    for at in rng.sample(range(len(out)), n):
        out[at] = f"new{seed}"
    return " ".join(out)


@pytest.mark.parametrize("limit", [2_000_000, 3_000])  # the smaller one deals every group out in parts
def test_classes_match_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(minhash, "PART_SHINGLES", limit)
    base, other = words(21, 300), words(22, 120)
    rows = [r for r in odd_rows() if r[0] is not None]
    rows += [(100 + i, _edited(i, base, i % 9), "a") for i in range(60)]  # some pairs just reach the limit, some miss it
    rows += [(200 + i, _edited(i, other, 1 + i % 3), "a") for i in range(30)]
    got = {r.doc_id: r for r in minhash.similar_sets(frame(spark, rows)).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == _classes(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_rows_without_an_id_or_a_table_without_rows(spark):
    text = " ".join(words(5, 40))
    got = minhash.similar_sets(frame(spark, [(None, text, "a"), (4, text, "a"), (None, "alone here", "a"), (None, None, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (0, 4, False), (4, 4, True)]
    assert minhash.similar_sets(frame(spark, [])).count() == 0


def test_equal_coordinates_estimate_the_similarity():
    a, b = (minhash.shingle_set(" ".join(words(3, 2000)[k:k + 1500])) for k in (0, 150))
    same = (minhash.signature(a, 2000) == minhash.signature(b, 2000)).mean()
    exact = len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist()))
    assert abs(same - exact) < 0.05
