"""Rows of drifted bronze files come back once, whatever the order and types of their columns."""

from __future__ import annotations

import datetime as dt

from marketlake.contracts import ORDERS
from marketlake.plans import restore

NAMES = ORDERS.columns + ["ingestion_date"]
T = dt.datetime(2026, 3, 5, 10, 30)


def _write(spark, base, name, rows, kind, columns=NAMES):
    folder = f"{base}/lake/bronze/orders/ingestion_date=2026-05-12/year=2026/month=3/{name}"
    spark.createDataFrame(rows, ", ".join(f"{c} {kind.get(c, 'string')}" for c in NAMES)).selectExpr(*columns).coalesce(1).write.parquet(folder)


def test_rows_come_back_once(spark, tmp_path):
    base, times = str(tmp_path), {c: "timestamp_ntz" for c in ORDERS.columns[3:]}
    row = lambda i, t=T: (i, "c", "delivered", t, T, None, T, T, "2026-05-12")
    _write(spark, base, "good", [row("a")], times)
    # Made-up drift: times as text, one of them no real date; columns reversed and one more; one column missing.
    text = times | {"order_purchase_timestamp": "string"}
    _write(spark, base, "text", [row("b", "2026-03-05 10:30:00"), row("b", "2026-03-05 10:30:00"), row("c", "2026-02-30 10:00:00")], text)
    _write(spark, base, "more", [row("d")], times, [*reversed(NAMES), "1 as year"])
    _write(spark, base, "less", [row("e")], times, NAMES[1:])
    for run in range(2):
        report = restore.restore_bronze_files(spark, base).collect()
        assert sorted((r.n_rows, r.restored_now) for r in report) == [(1, run == 0), (3, run == 0)]
        got = restore.rows_with_source(spark, base).collect()
        assert sorted((r.order_id, r.order_purchase_timestamp) for r in got if r.order_id != "c") == [("a", T), ("b", T), ("b", T), ("d", T)]
        assert [r.order_purchase_timestamp for r in got if r.order_id == "c"] == [None]
        assert all(r.source_path.startswith("lake/bronze/orders/ingestion_date=2026-05-12/") for r in got)
    assert len(list(tmp_path.glob("lake/bronze/_quarantine/orders/**/*.parquet"))) >= 3


def test_a_table_without_files(spark, tmp_path):
    assert restore.restore_quarantined_orders(spark, str(tmp_path)).count() == 0
