"""Distributed ranking helpers against a brute-force ranking in pandas."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.operators.ranking import cumulative_rank, top_k_per_group


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    # One hot group holds a third of the rows; values repeat to exercise tie-breaks.
    return [("hot" if i % 3 == 0 else f"g{i % 17}", f"id{i:04d}", rnd.randint(0, 40)) for i in range(n)]


def test_top_k_per_group_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id string, v int")
    got = sorted((r.g, r.rank, r.id) for r in
                 top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, salt_buckets=8).collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_cumulative_rank_matches_brute_force(spark):
    rows = [(f"s{i:03d}", float(v)) for i, (_, _, v) in enumerate(_rows(300))]
    df = spark.createDataFrame(rows, "id string, v double").repartition(7)
    got = [(r["rank"], r.id, r.cum, r.total_cum) for r in
           cumulative_rank(df, [F.desc("v"), F.asc("id")], {"cum": "v"}).orderBy("rank").collect()]
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, want = 0.0, []
    for i, (sid, v) in enumerate(ordered):
        running += v
        want.append((i + 1, sid, running, sum(x[1] for x in rows)))
    assert got == want
