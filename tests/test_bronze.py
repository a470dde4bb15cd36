"""Bronze by contract: columns by name, drops, accounting, idempotent date folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.contracts import CUSTOMERS, ORDERS, PRODUCTS
from marketlake.operators import bronze
from marketlake.sources import lake
from tests.helpers import raw_frame

D1, D2 = dt.date(2026, 5, 11), dt.date(2026, 5, 12)

# Made-up orders for the test.
ORDERS_ROWS = [
    {"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
     "order_purchase_timestamp": "2018-03-01 10:00:00", "order_estimated_delivery_date": "2018-03-20 00:00:00"},
    {"order_id": "o2", "customer_id": "c2", "order_status": "delivered",
     "order_purchase_timestamp": "2018-03-01", "order_estimated_delivery_date": "2018-03-20 00:00:00"},
    {"order_id": "o3", "customer_id": "c3", "order_status": "shipped",
     "order_purchase_timestamp": "2018-04-02 11:00:00", "order_approved_at": "2018-02-30 00:00:00",
     "order_estimated_delivery_date": "2018-04-20 00:00:00"},
]


def test_columns_by_name_extra_dropped_missing_fails(spark):
    raw = raw_frame(spark, CUSTOMERS, [{"customer_id": "007", "customer_unique_id": "12e3",
                                        "customer_zip_code_prefix": "01234", "customer_city": " Sao Paulo ",
                                        "customer_state": "SP"}], D1)
    shuffled = raw.select("customer_state", "customer_city", "ingestion_date", "customer_zip_code_prefix",
                          "customer_unique_id", "customer_id", F.lit("x").alias("extra"))
    out = bronze.bronze_rows(shuffled, CUSTOMERS, D1).collect()
    assert [tuple(r) for r in out] == [("007", "12e3", 1234, " Sao Paulo ", "SP")]
    with pytest.raises(ValueError, match="customer_state"):
        bronze.bronze_rows(raw.drop("customer_state"), CUSTOMERS, D1)


def test_products_headers_are_corrected(spark):
    raw = raw_frame(spark, PRODUCTS, [{"product_id": "p1", "product_name_lenght": "1.9",
                                       "product_weight_g": "3000000000"}], D1)
    out = bronze.bronze_rows(raw, PRODUCTS, D1)
    assert "product_name_length" in out.columns and "product_name_lenght" not in out.columns
    row = out.first()
    assert row["product_name_length"] == 1 and row["product_weight_g"] is None


def test_orders_drop_and_accounting(spark, tmp_path):
    raw = raw_frame(spark, ORDERS, ORDERS_ROWS, D1)
    result = bronze.write_bronze(raw, ORDERS, D1, str(tmp_path))
    assert (result.rows_read, result.rows_written, result.rows_dropped) == (3, 2, 1)
    out = bronze.read_bronze(spark, str(tmp_path), ORDERS).orderBy("order_id").collect()
    assert [(r.order_id, r.year, r.month, r.order_approved_at) for r in out] == [
        ("o1", 2018, 3, None), ("o3", 2018, 4, None)]


def test_rerun_replaces_only_its_date(spark, tmp_path):
    root = str(tmp_path)
    bronze.write_bronze(raw_frame(spark, ORDERS, ORDERS_ROWS, D1), ORDERS, D1, root)
    bronze.write_bronze(raw_frame(spark, ORDERS, ORDERS_ROWS, D2), ORDERS, D2, root)
    # Rerun D2 without the April order: its month folder must disappear, D1 stays.
    bronze.write_bronze(raw_frame(spark, ORDERS, ORDERS_ROWS[:1], D2), ORDERS, D2, root)
    months = (bronze.read_bronze(spark, root, ORDERS).groupBy("ingestion_date", "month").count()
              .orderBy("ingestion_date", "month").collect())
    assert [(r.ingestion_date, r.month, r["count"]) for r in months] == [(D1, 3, 1), (D1, 4, 1), (D2, 3, 1)]
    assert not (tmp_path / "orders" / f"ingestion_date={D2}" / "year=2018" / "month=4").exists()
    first = bronze.read_bronze(spark, root, ORDERS, D2).collect()
    bronze.write_bronze(raw_frame(spark, ORDERS, ORDERS_ROWS[:1], D2), ORDERS, D2, root)
    assert bronze.read_bronze(spark, root, ORDERS, D2).collect() == first
    assert lake.snapshot_done(spark, f"{root}/orders", D2)


def test_file_schema_of_orders(spark, tmp_path):
    import pyarrow.parquet as pq
    bronze.write_bronze(raw_frame(spark, ORDERS, ORDERS_ROWS, D1), ORDERS, D1, str(tmp_path))
    part = next((tmp_path / "orders").rglob("*.parquet"))
    assert pq.read_schema(part).names == ORDERS.columns + ["ingestion_date"]
