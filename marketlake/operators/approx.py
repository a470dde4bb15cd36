"""Approximate measures computed with Spark's built-in sketches.

Each is one aggregate whose per-task state is a fixed-size sketch that merges
associatively, so memory stays bounded however large a group gets:

* distinct buyers: HyperLogLog++ (``approx_count_distinct``),
* lead-time quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  which return values present in the data,
* top sellers: a frequent-items sketch (``approx_top_k``) over every item line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.marts import Marts

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Items the frequent-items sketch tracks; its count error is a small fraction of
# all lines divided by this size.
TOP_K_TRACKED = 10_000


def approx_distinct_buyers(m: Marts) -> DataFrame:
    orders = m.fact_orders.join(
        m.dim_customer.select("customer_id", "customer_unique_id", "state"), "customer_id", "inner")
    return orders.groupBy("purchase_month", "state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_buyers"))


def approx_lead_time_quantiles(m: Marts) -> DataFrame:
    orders = (m.fact_orders.where(F.col("lead_days").isNotNull())
              .join(m.dim_customer.select("customer_id", "state"), "customer_id", "left"))
    q = F.percentile_approx("lead_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (orders.groupBy("state").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
            .select("state", "n_orders", F.col("_q")[0].cast("int").alias("p50_lead_days"),
                    F.col("_q")[1].cast("int").alias("p90_lead_days")))


def approx_top_sellers(items: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with most item lines, estimated in one pass over ``items``."""
    top = items.agg(F.expr(f"approx_top_k(seller_id, {int(k)}, {TOP_K_TRACKED})").alias("_top"))
    return top.select(F.posexplode("_top").alias("_pos", "_item")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_item.item").alias("seller_id"),
        F.col("_item.count").cast("long").alias("approx_lines"))
