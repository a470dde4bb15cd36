"""Choosing the delivery a load uses."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.contracts import TABLES
from marketlake.plans import delivery

D1, D2, D3 = dt.date(2026, 5, 11), dt.date(2026, 5, 12), dt.date(2026, 5, 13)


def _raw(spark, dates_per_table):
    return {c.raw: spark.createDataFrame([(d,) for d in dates_per_table.get(c.table, [])],
                                         "ingestion_date date") for c in TABLES}


def test_latest_complete_wins_over_later_partial(spark):
    raw = _raw(spark, {c.table: [D1, D2] for c in TABLES} | {"orders": [D1, D2, D3]})
    assert delivery.resolve(raw) == (D2, 8)


def test_explicit_date_and_errors(spark):
    raw = _raw(spark, {c.table: [D1] for c in TABLES} | {"orders": [D1, D3]})
    assert delivery.resolve(raw, "2026-05-13") == (D3, 1)
    with pytest.raises(ValueError):
        delivery.resolve(raw, "2026-13-45")
    with pytest.raises(LookupError):
        delivery.resolve(_raw(spark, {"orders": [D1]}))


def test_report_row(spark):
    raw = _raw(spark, {c.table: [D1] for c in TABLES})
    row = delivery.resolution_report(spark, raw).first()
    assert (row.requested, row.resolved_date, row.n_tables, row.is_complete) == (None, D1, 8, True)
