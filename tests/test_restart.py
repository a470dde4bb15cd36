"""Restartable jobs: a half-written date is replaced whole, finished dates stay untouched."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from marketlake.plans import analytics, ingest
from marketlake.plans.layout import Layout
from marketlake.sources import fs


def _copy_source(small, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for path in Path(small).glob("*.parquet"):  # contents only, as the original may be read-only
        shutil.copyfile(path, source / path.name)
    return str(source)


def test_backfill_replaces_half_written_date(spark, small, tmp_path):
    source = _copy_source(small, tmp_path)
    layout = Layout.for_source(spark, source)
    # A stopped run left a file in the 2026-05-11 orders folder and no success marker.
    day = f"{layout.bronze}/orders/ingestion_date=2026-05-11/year=1999/month=1"
    spark.createDataFrame([("x",)], "order_id string").write.parquet(day)
    spark_marker = f"{layout.bronze}/orders/ingestion_date=2026-05-11/_SUCCESS"
    assert not fs.exists(spark, spark_marker)

    first = {(r.table_name, r.ingestion_date): r.rows_written
             for r in ingest.bronze_backfill_restart(spark, source).collect()}
    orders = ingest.bronze_ops.read_bronze(spark, layout.bronze, ingest.ORDERS)
    assert orders.where("year = 1999").count() == 0
    assert fs.exists(spark, spark_marker)

    finished = fs.list_names(spark, f"{layout.bronze}/customers/ingestion_date=2026-05-12")
    second = {(r.table_name, r.ingestion_date): r.rows_written
              for r in ingest.bronze_backfill_restart(spark, source).collect()}
    assert second == first
    assert fs.list_names(spark, f"{layout.bronze}/customers/ingestion_date=2026-05-12") == finished
    assert first[("orders", dt.date(2026, 5, 11))] == orders.where(
        "ingestion_date = DATE'2026-05-11'").count()


def test_nightly_refresh_twice_gives_the_same_outputs(spark, small, tmp_path):
    source = _copy_source(small, tmp_path)
    once = sorted(tuple(r) for r in analytics.nightly_refresh(spark, source).collect())
    twice = sorted(tuple(r) for r in analytics.nightly_refresh(spark, source).collect())
    assert once == twice
    layout = Layout.for_source(spark, source)
    marts = analytics.read_published_marts(spark, layout.analytics)
    assert marts.fact_orders.count() == dict(((s, t), n) for s, t, n in once)[("mart", "fact_orders")]
    assert spark.table("stg.orders").count() == dict(((s, t), n) for s, t, n in once)[("staging", "orders")]


def test_measures_reuse_published_marts_of_the_same_inputs(spark, small, tmp_path):
    import pyarrow.parquet as pq
    source = tmp_path / "source"
    (source / "raw_orders.parquet").mkdir(parents=True)
    for path in Path(small).glob("*.parquet"):
        shutil.copyfile(path, source / "raw_orders.parquet" / "part-0.parquet"
                        if path.name == "raw_orders.parquet" else source / path.name)
    source = str(source)
    rebuilt = analytics.load_marts(spark, source)
    assert rebuilt.published == {}
    want = sorted((tuple(r) for r in analytics.kpi_gmv_orders(spark, source).collect()), key=repr)
    analytics.build_star_schema(spark, source)
    reused = analytics.load_marts(spark, source)
    assert sorted(reused.published) == sorted(["dim_customer", "dim_seller", "dim_product", "dim_calendar",
                                               "fact_order_items", "fact_orders"])
    assert sorted((tuple(r) for r in analytics.kpi_gmv_orders(spark, source).collect()), key=repr) == want
    # A new file arriving in an input table makes the published tables stale.
    table = pq.read_table(f"{small}/raw_orders.parquet")
    pq.write_table(table.slice(0, 0), f"{source}/raw_orders.parquet/part-1.parquet")
    assert analytics.load_marts(spark, source).published == {}


def test_a_file_replaced_in_place_changes_every_answer(spark, small, tmp_path):
    import pyarrow.parquet as pq
    source = _copy_source(small, tmp_path)
    analytics.build_star_schema(spark, source)
    before = ingest.stg_order_items(spark, source)
    n, gmv = before.count(), analytics.kpi_gmv_orders(spark, source).agg({"gmv": "sum"}).first()[0]
    path = f"{source}/raw_order_items.parquet"
    table = pq.read_table(path)
    pq.write_table(table.slice(0, table.num_rows // 2), path)
    assert ingest.stg_order_items(spark, source).count() < n
    assert analytics.kpi_gmv_orders(spark, source).agg({"gmv": "sum"}).first()[0] < gmv


def test_a_bronze_table_stays_readable_after_another_run(spark, small, tmp_path):
    source = _copy_source(small, tmp_path)
    first = ingest.bronze_sellers(spark, source)
    n = first.count()
    ingest.bronze_sellers(spark, source)
    assert len(first.collect()) == n
