"""Sketch-based measures stay within their promised error of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from marketlake.contracts import ORDER_ITEMS
from marketlake.plans import analytics
from marketlake.sources.tables import read_table


def test_distinct_buyers_within_five_percent(spark, medium):
    m = analytics.load_marts(spark, medium)
    exact = {(r.purchase_month, r.state): r.exact for r in
             m.fact_orders.join(m.dim_customer, "customer_id").groupBy("purchase_month", "state")
             .agg(F.count_distinct("customer_unique_id").alias("exact")).collect()}
    got = {(r.purchase_month, r.state): r.approx_buyers
           for r in analytics.approx_distinct_buyers(spark, medium).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= max(0.05 * exact[k], 0.05 * 100) for k in got)


def test_lead_time_quantiles_by_rank(spark, medium):
    m = analytics.load_marts(spark, medium)
    values = {}
    for r in (m.fact_orders.where("lead_days IS NOT NULL").join(m.dim_customer, "customer_id", "left")
              .select("state", "lead_days").collect()):
        values.setdefault(r.state, []).append(r.lead_days)
    for row in analytics.approx_lead_time_quantiles(spark, medium).collect():
        xs = sorted(values[row.state])
        assert row.n_orders == len(xs)
        for q, v in ((0.5, row.p50_lead_days), (0.9, row.p90_lead_days)):
            below = bisect.bisect_left(xs, v) / len(xs)
            at_or_below = bisect.bisect_right(xs, v) / len(xs)
            assert v in xs and below <= q + 0.01 and at_or_below >= q - 0.01


def test_top_sellers_within_error(spark, medium):
    items = read_table(spark, medium, ORDER_ITEMS.raw)
    n = items.count()
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = analytics.approx_top_sellers(spark, medium).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert got[0].seller_id == max(exact, key=exact.get)
    for r in got:
        assert abs(r.approx_lines - exact[r.seller_id]) <= 0.001 * n
        assert exact[r.seller_id] >= tenth - 0.002 * n
