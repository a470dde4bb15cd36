"""Laws that tie the jobs together, checked on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.contracts import ORDERS
from marketlake.plans import analytics, ingest, quality

SCALES = ["medium", "odd"]


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


@pytest.mark.parametrize("scale", SCALES)
def test_drop_accounting_matches_bronze(spark, request, scale):
    source = request.getfixturevalue(scale)
    acct = {r.ingestion_date: r for r in quality.drop_accounting(spark, source).collect()}
    assert all(r.rows_raw == r.rows_kept + r.rows_dropped for r in acct.values())
    written = {r.ingestion_date: r.rows_written for r in ingest.bronze_backfill_restart(spark, source).collect()
               if r.table_name == ORDERS.table}
    assert written == {d: r.rows_kept for d, r in acct.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_gmv_is_the_same_everywhere(spark, request, scale):
    source = request.getfixturevalue(scale)
    m = analytics.load_marts(spark, source)
    items_total = m.fact_order_items.agg(F.sum(F.col("price").cast("decimal(18,2)"))).first()[0]
    assert _sum(m.fact_orders, "items_price") == items_total
    assert _sum(analytics.kpi_gmv_orders(spark, source), "gmv") == items_total
    perf = analytics.performance_over_time(spark, source)
    for level in ("detail", "state", "all"):
        assert _sum(perf.where(F.col("level") == level), "gmv") == items_total
    conc = analytics.seller_concentration(spark, source).orderBy(F.desc("rank")).first()
    assert conc.cum_gmv == items_total and abs(conc.cum_share - 1.0) < 1e-12
    assert _sum(analytics.category_scorecard(spark, source), "gmv") == items_total


@pytest.mark.parametrize("scale", SCALES)
def test_shares_sum_to_one(spark, request, scale):
    source = request.getfixturevalue(scale)
    assert abs(_sum(analytics.kpi_payment_mix(spark, source), "value_share") - 1.0) < 1e-9
    for row in (analytics.order_status_funnel(spark, source).groupBy("purchase_month")
                .agg(F.sum("share").alias("s")).collect()):
        assert abs(row.s - 1.0) < 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_staging_holds_bronze_of_one_date(spark, request, scale):
    source = request.getfixturevalue(scale)
    report = {r.table_name: r.rows_loaded for r in ingest.stage_delivery(spark, source).collect()}
    latest = ingest.resolve_latest_ingestion_date(spark, source).first().resolved_date
    for table, rows in report.items():
        staged = ingest.staged_table(spark, source, table)
        assert staged.count() == rows
        assert [r[0] for r in staged.select("ingestion_date").distinct().collect()] in ([latest], [])
