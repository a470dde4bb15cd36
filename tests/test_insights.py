"""Planning jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pytest

from marketlake.operators import buyers


def test_buyers_are_summed_up_once_before_they_are_scored(spark):
    # Made-up orders: one buyer has two customer ids, and three orders have no known buyer.
    orders = [("c1", 1, 5), ("c2", 2, 5), ("c3", 2, None), ("c4", 3, 1), (None, 4, 9), ("gone", 4, 9)]
    marts = SimpleNamespace(
        dim_customer=spark.createDataFrame([("c1", "a"), ("c2", "a"), ("c3", "b"), ("c4", None)], "customer_id string, customer_unique_id string"),
        fact_orders=spark.createDataFrame([(c, dt.datetime(2026, 4, day), price) for c, day, price in orders],
                                          "customer_id string, purchase_ts timestamp_ntz, items_price int"))
    scores = buyers.buyer_value_scores(marts)
    assert "Join" not in scores._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, scores.collect())) == [("a", dt.date(2026, 4, 2), 2, 10, 1, 3, 3), ("b", dt.date(2026, 4, 2), 1, 0, 1, 1, 1)]
    marts.fact_orders = marts.fact_orders.limit(0)
    assert buyers.buyer_value_scores(marts).isEmpty()
