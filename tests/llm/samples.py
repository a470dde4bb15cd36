"""Small made-up rows for the text operators, odd ones included."""

from __future__ import annotations

import random


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """NULLs in every column, empty and blank texts, a long text, copies and repeated rows."""
    passage = " ".join(words(1, 60))
    base = " ".join(words(2, 200))
    return [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (None, "no id here", "a"),
        (4, f"before {passage} after", "a"), (5, f"{' '.join(words(3, 50))} {passage} {' '.join(words(4, 50))}", "b"),
        (6, f"{base} {passage} and {base}", "b"), (7, base, "b"), (8, base, "c"), (8, base, "c"),
        (9, "Äé😀 " * 90, "a"), (10, " ".join(words(5, 20_000)), "a"), (11, "x" * 900, "a"), (12, "one two", None),
        (13, base.upper(), "c"), (14, base.replace(base[50:60], "changed"), "c"),
    ]


def frame(spark, rows=None, kind="doc_id long, text string, source string"):
    """The rows with extra columns whose names the operators use themselves."""
    df = spark.createDataFrame(odd_rows() if rows is None else rows, kind)
    return df.selectExpr("*", "'x' as row_key", "7 as span", "1 as spans", "0 as n_words", "'y' as quality", "2 as known")
