"""Forecasts beat simple guesses on months and orders that they never learnt from."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from marketlake.operators import forecasts
from marketlake.plans import analytics


@pytest.fixture(scope="module")
def marts(spark):
    return analytics.load_marts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def _made_up_sales(spark, last_three: float):
    """Two categories that sell 100, 110, 120 ... and half as much; the last three months are given."""
    months = [dt.date(2025, i, 1) for i in range(1, 13)]
    rows = [("o", 1, p, m, (100.0 + 10 * i if i < 9 else last_three) * k)
            for i, m in enumerate(months) for p, k in (("p1", 1.0), ("p2", 0.5))]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, product_id string, purchase_month date, price double")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, category string")
    return SimpleNamespace(fact_order_items=items, dim_product=products)


def test_sales_follow_the_line_and_ignore_the_months_under_test(spark, tmp_path):
    for last_three in (1.0, 5000.0):
        got = {(r.category, r.purchase_month): r for r in forecasts.category_sales_forecast(
            _made_up_sales(spark, last_three), str(tmp_path / "m")).collect()}
        assert len(got) == 12
        for i, month in enumerate((10, 11, 12)):
            row = got["toys", dt.date(2025, month, 1)]
            assert row.is_test and float(row.gmv) == last_three and row.forecast_gmv == pytest.approx(190 + 10 * i)
            assert got["unknown", dt.date(2025, month, 1)].forecast_gmv == pytest.approx(95 + 5 * i)
        assert got["toys", dt.date(2026, 3, 1)].gmv is None


def test_sales_forecast_beats_repeating_the_last_known_month(spark, marts, tmp_path):
    rows = forecasts.category_sales_forecast(marts, str(tmp_path / "sales")).where("is_test").collect()
    first = min(r.purchase_month for r in rows)
    known = (first - dt.timedelta(days=1)).replace(day=1)
    sold = marts.fact_order_items.where(f"purchase_month = date'{known}'").join(
        marts.dim_product, "product_id", "left").selectExpr("coalesce(category, 'unknown') as c", "price").groupBy("c").sum("price")
    before = {r[0]: r[1] or 0.0 for r in sold.collect()}
    error = sum(abs(r.forecast_gmv - float(r.gmv)) for r in rows)
    assert error <= 0.9 * sum(abs(before.get(r.category, 0.0) - float(r.gmv)) for r in rows)


def test_promises_hold_for_nine_in_ten_and_beat_any_single_number(spark, marts, tmp_path):
    rows = forecasts.delivery_promise_model(marts, str(tmp_path / "promise")).where("is_test").collect()
    assert 0.85 <= sum(r.lead_days <= r.promised_days for r in rows) / len(rows) <= 0.95
    cost = lambda days, promise: 0.9 * max(days - promise, 0) + 0.1 * max(promise - days, 0)
    single = min(sum(cost(r.lead_days, p) for r in rows) for p in range(80))
    assert sum(cost(r.lead_days, r.promised_days) for r in rows) <= 0.9 * single
