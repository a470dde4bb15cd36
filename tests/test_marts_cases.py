"""Star schema and measures on small hand-built deliveries."""

from __future__ import annotations

import datetime as dt

from marketlake.contracts import (CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS,
                                  ORDER_REVIEWS, ORDERS, PRODUCTS, SELLERS)
from marketlake.operators import kpis, marts
from tests.helpers import raw_frame

D = dt.date(2026, 5, 12)


def _snapshot(spark, orders, items=(), payments=(), reviews=(), customers=(), products=()):
    return marts.Snapshot(
        orders=raw_frame(spark, ORDERS, list(orders), D),
        order_items=raw_frame(spark, ORDER_ITEMS, list(items), D),
        order_payments=raw_frame(spark, ORDER_PAYMENTS, list(payments), D),
        order_reviews=raw_frame(spark, ORDER_REVIEWS, list(reviews), D),
        customers=raw_frame(spark, CUSTOMERS, list(customers), D),
        sellers=raw_frame(spark, SELLERS, [], D),
        products=raw_frame(spark, PRODUCTS, list(products), D),
        category_translation=raw_frame(spark, CATEGORY_TRANSLATION, [], D),
        state_regions=spark.createDataFrame([("SP", "southeast")], "state string, region string"))


def _order(oid, purchase, delivered=None, estimated="2018-03-10 00:00:00", status="delivered"):
    # Made-up order rows for the test.
    return {"order_id": oid, "customer_id": "c1", "order_status": status,
            "order_purchase_timestamp": purchase, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated}


def test_one_order_totals_are_not_multiplied(spark):
    snap = _snapshot(
        spark, [_order("o1", "2018-03-01 10:00:00", "2018-03-05 12:00:00")],
        items=[{"order_id": "o1", "order_item_id": "1", "product_id": "p1", "seller_id": "s1", "price": "10.00",
                "freight_value": "1.50"},
               {"order_id": "o1", "order_item_id": "2", "product_id": "p1", "seller_id": "s1", "price": "20.00",
                "freight_value": "2.50"},
               {"order_id": "o1", "order_item_id": "2", "product_id": "p1", "seller_id": "s1", "price": "20.00",
                "freight_value": "2.50"}],
        payments=[{"order_id": "o1", "payment_sequential": "1", "payment_type": "voucher", "payment_value": "5"},
                  {"order_id": "o1", "payment_sequential": "2", "payment_type": "credit_card",
                   "payment_value": "29"}],
        reviews=[{"review_id": "r1", "order_id": "o1", "review_score": "5",
                  "review_creation_date": "2018-03-06 00:00:00"},
                 {"review_id": "r2", "order_id": "o1", "review_score": "1",
                  "review_creation_date": "2018-03-07 00:00:00"}])
    m = marts.build_marts(snap)
    row = m.fact_orders.first()
    assert m.fact_orders.count() == 1
    assert (row.n_items, float(row.items_price), float(row.items_freight)) == (2, 30.0, 4.0)
    assert (row.n_payments, float(row.payment_value), row.review_count, row.review_sum) == (2, 34.0, 2, 6)
    assert (row.lead_days, row.delay_days, row.is_late) == (4, -5, False)
    score = kpis.kpi_review_score(m).first()
    assert (score.category, score.n_orders, score.avg_score) == ("unknown", 1, 3.0)


def test_late_rate_counts_delivered_orders_only(spark):
    snap = _snapshot(spark, [
        _order("o1", "2018-03-01 10:00:00", "2018-03-10 12:00:00"),
        _order("o2", "2018-03-01 10:00:00", "2018-03-11 09:00:00"),
        _order("o3", "2018-03-01 10:00:00", None, status="shipped")],
        customers=[{"customer_id": "c1", "customer_unique_id": "u1", "customer_city": "x",
                    "customer_state": "SP"}])
    row = kpis.kpi_late_rate(marts.build_marts(snap)).first()
    assert (row.state, row.n_delivered, row.n_late, row.late_rate) == ("SP", 2, 1, 0.5)


def test_gap_month_has_no_previous_value(spark):
    snap = _snapshot(spark, [_order("o1", "2018-01-15 10:00:00"), _order("o2", "2018-03-15 10:00:00")],
                     items=[{"order_id": o, "order_item_id": "1", "product_id": "p1", "seller_id": "s1",
                             "price": "10"} for o in ("o1", "o2")])
    rows = kpis.performance_over_time(marts.build_marts(snap)).where("level = 'all'").orderBy(
        "purchase_month").collect()
    assert [(r.purchase_month, r.prev_gmv) for r in rows] == [(dt.date(2018, 1, 1), None),
                                                               (dt.date(2018, 3, 1), None)]


def test_repeated_order_keeps_the_greatest_row(spark):
    snap = _snapshot(spark, [_order("o1", "2018-03-01 10:00:00", status="shipped"),
                             _order("o1", "2018-03-01 10:00:00", status="delivered"),
                             _order("o1", "bad", status="zzz")])
    rows = marts.build_marts(snap).fact_orders.collect()
    assert [r.order_status for r in rows] == ["shipped"]


def test_calendar_has_no_gaps(spark):
    snap = _snapshot(spark, [_order("o1", "2018-02-27 10:00:00"), _order("o2", "2018-03-02 08:00:00")])
    cal = marts.build_marts(snap).dim_calendar.orderBy("date").collect()
    assert [r.date.day for r in cal] == [27, 28, 1, 2]
    assert [r.day_of_week for r in cal] == [2, 3, 4, 5]
