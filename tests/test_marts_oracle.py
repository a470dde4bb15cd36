"""Star schema and measures against their reference SQL at two scales and on odd rows."""

from __future__ import annotations

import pytest

from marketlake.plans import analytics
from tests.oracle import assert_matches

NAMES = [
    "dim_customer", "dim_seller", "dim_product", "dim_calendar", "fact_order_items", "fact_orders",
    "kpi_gmv_orders", "kpi_lead_time", "kpi_late_rate", "kpi_review_score", "kpi_freight",
    "kpi_payment_mix", "installments_by_value_band", "most_delayed_regions",
    "revenue_vs_satisfaction", "review_drivers", "performance_over_time", "seller_scorecard",
    "category_scorecard", "cross_state_shipments", "customer_repeat_rate",
    "freight_share_by_category", "late_rate_by_month_region", "top_products_by_gmv",
    "seller_concentration", "order_status_funnel", "payment_reconciliation",
    "delivery_stage_times", "review_answer_time",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference_sql(spark, request, scale, name):
    source = request.getfixturevalue(scale)
    df = getattr(analytics, name)(spark, source)
    assert_matches(df, getattr(analytics, name.upper() + "_SQL"), source)
