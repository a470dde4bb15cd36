"""Amounts that no money total can hold."""

from __future__ import annotations

from marketlake.operators.checks import money_left_out


def test_amounts_beyond_the_money_type_are_counted(spark):
    # Made-up amounts: two fit, two are too large, the others are no numbers.
    amounts = ["12.50", "9999999999999998", "1e16", "-3e20", "abc", None]
    raw = spark.createDataFrame([("2026-01-01", a, None) for a in amounts], "ingestion_date string, price string, fee string")
    got = {r.column_name: tuple(r)[3:] for r in money_left_out(raw, "items", ["price", "fee"]).collect()}
    assert got == {"price": (4, 2, 3e20), "fee": (0, 0, None)}
