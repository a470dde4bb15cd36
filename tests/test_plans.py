"""Physical plans: filters and column lists reach the scans, and measures stay in the JVM."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.contracts import ORDERS
from marketlake.operators import bronze
from marketlake.plans import analytics
from marketlake.sources import lake
from tests.helpers import raw_frame

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["kpi_gmv_orders", "fact_orders", "review_drivers", "seller_scorecard"])
def test_measures_have_no_python_stages(spark, medium, name):
    plan = _plan(getattr(analytics, name)(spark, medium))
    assert not any(node in plan for node in PYTHON_NODES)


def test_snapshot_filter_reaches_the_scan(spark, medium):
    plan = _plan(analytics.kpi_payment_mix(spark, medium))
    assert "raw_order_payments.parquet" in plan and "raw_orders.parquet" not in plan
    assert "PushedFilters: [IsNotNull(ingestion_date), EqualTo(ingestion_date," in plan


def test_month_columns_are_pruned(spark, medium):
    df = analytics.fact_orders(spark, medium).select("order_id", "purchase_month")
    plan = _plan(df)
    assert "raw_order_payments.parquet" not in plan and "raw_order_reviews.parquet" not in plan


def test_date_folder_is_pruned(spark, tmp_path):
    d1, d2 = dt.date(2026, 5, 11), dt.date(2026, 5, 12)
    rows = [{"order_id": "o1", "order_purchase_timestamp": "2018-03-01 10:00:00",
             "order_estimated_delivery_date": "2018-03-20 00:00:00"}]
    for d in (d1, d2):
        bronze.write_bronze(raw_frame(spark, ORDERS, rows, d), ORDERS, d, str(tmp_path))
    df = bronze.read_bronze(spark, str(tmp_path), ORDERS).where(f"ingestion_date = DATE'{d2}'")
    assert "PartitionFilters: [isnotnull(ingestion_date" in _plan(df)
    assert df.count() == 1
    assert lake.latest_snapshot(spark, f"{tmp_path}/orders") == d2
    assert lake.finished_dates(spark, f"{tmp_path}/orders") == [d1, d2]
    leaf = [p for p in lake.read_snapshot(spark, f"{tmp_path}/orders", d2, ORDERS.file_schema(),
                                          ORDERS.partition_by).inputFiles()]
    assert lake.read_files(spark, leaf).columns == ORDERS.columns + ["ingestion_date"]
