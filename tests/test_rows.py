"""Rows set aside and rows kept add up to the raw table, with their values unchanged."""

from __future__ import annotations

import datetime as dt

from marketlake.contracts import ORDERS
from marketlake.operators.reports import read_reports, save_report
from marketlake.plans import rows
from marketlake.sources import lake
from tests.helpers import raw_frame

D = dt.date(2026, 1, 1)


def test_every_row_is_either_clean_or_quarantined(spark, tmp_path):
    # Made-up orders, some with damaged times.
    good = {"order_id": "a", "order_purchase_timestamp": "2025-01-01 10:00:00"}
    given = [good, good, {"order_id": "b"}, {**good, "order_id": "c", "order_approved_at": ""},
             {**good, "order_id": "d", "order_purchase_timestamp": "2025-01-01 10:00:00\n"}]
    raw = raw_frame(spark, ORDERS, given, D)
    root = str(tmp_path)
    lake.publish(spark, root, {"orders": rows.split_rows(raw, ORDERS, root)})
    clean, bad = (rows.checked_rows(spark, root, ORDERS, v) for v in ("clean", "quarantined"))
    assert {r.order_id: r.bad_columns for r in bad.collect()} == {
        "b": "order_purchase_timestamp", "c": "order_approved_at", "d": "order_purchase_timestamp"}
    both = clean.unionByName(bad).select(raw.columns)
    assert both.exceptAll(raw).isEmpty() and raw.exceptAll(both).isEmpty()


def test_an_empty_table_has_nothing_to_set_aside(spark, tmp_path):
    root = str(tmp_path)
    lake.publish(spark, root, {"orders": rows.split_rows(raw_frame(spark, ORDERS, [], D), ORDERS, root)})
    assert rows.checked_rows(spark, root, ORDERS, "clean").count() == 0


def test_a_repeated_load_replaces_its_report(spark, tmp_path):
    root = f"{tmp_path}/reports"
    assert read_reports(spark, root).count() == 0
    save_report(spark, root, "bronze", "orders", D, 5, 4)
    save_report(spark, root, "bronze", "orders", D, 7, 4)
    save_report(spark, root, "staging", "orders", D, 4, 4, year_nulls=0, month_nulls=0,
                min_purchase_ts="2025-01-01 10:00:00", max_purchase_ts="2025-01-01 10:00:00")
    got = {r.stage: r for r in read_reports(spark, root).collect()}
    assert got["bronze"].rows_dropped == 3 and got["bronze"].min_purchase_ts is None
    assert got["staging"].min_purchase_ts == dt.datetime(2025, 1, 1, 10)
