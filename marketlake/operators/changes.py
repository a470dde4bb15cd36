"""Order changes across deliveries: reduction, change capture and merging.

Within one delivery an order's valid rows (purchase time conforms) reduce to
one by the kept-order rule.  Across deliveries the newest delivery wins.  The
merge keeps, per order, the row of its greatest delivery date and its first
date; because that rule is order-free and idempotent, merging a delivery twice
or out of order gives the same table, which is what makes reruns and stream
replays safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.marts import ORDER_PREFERENCE, reduce_orders

# The eight conformed order values, in table order.
ORDER_VALUES = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)


def reduced_deliveries(raw_orders: DataFrame) -> DataFrame:
    """One conformed row per (ingestion_date, order_id) with a valid purchase time."""
    r = reduce_orders(raw_orders, by=("ingestion_date", "order_id"))
    return r.select(
        "ingestion_date", "order_id", "customer_id", "order_status",
        F.col("purchase_ts").alias("order_purchase_timestamp"),
        F.col("approved_ts").alias("order_approved_at"),
        F.col("carrier_ts").alias("order_delivered_carrier_date"),
        F.col("delivered_ts").alias("order_delivered_customer_date"),
        F.col("estimated_ts").alias("order_estimated_delivery_date"))


def change_capture(raw_orders: DataFrame) -> DataFrame:
    """Per (delivery, order): insert, update or same against the state before it.

    The state before date D is the order's reduced row at its greatest earlier
    date; ``lag`` over each order's deliveries reads it (one row per delivery
    holding the order, so the window never grows with the data).
    """
    rows = reduced_deliveries(raw_orders)
    history = Window.partitionBy("order_id").orderBy("ingestion_date")
    prev = F.lag(F.struct(*ORDER_VALUES), 1).over(history)
    with_prev = rows.withColumn("_prev", prev)
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in ORDER_VALUES])
    change = (F.when(F.col("_prev").isNull(), "insert").when(differs, "update").otherwise("same"))
    return with_prev.select(
        "ingestion_date", "order_id", change.alias("change_type"),
        F.col("_prev.order_status").alias("old_status"), F.col("order_status").alias("new_status"))


def delivered_orders(reduced: DataFrame) -> DataFrame:
    """Reduced rows of any deliveries shaped like the current-orders table: one row per order."""
    newest = F.max(F.struct("ingestion_date", *ORDER_VALUES[1:])).alias("_newest")
    rows = reduced.groupBy("order_id").agg(newest, F.min("ingestion_date").alias("first_ingestion_date"))
    return rows.select("order_id", *[F.col(f"_newest.{c}").alias(c) for c in ORDER_VALUES[1:]],
                       "first_ingestion_date", F.col("_newest.ingestion_date").alias("last_ingestion_date"))


def merge_orders(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Merge delivery rows into the current-orders table by order_id.

    A row from a delivery at least as new as the current one replaces it; the
    first date is the smaller of the two.  Unlike a full join, the aggregate leaves the
    rows partitioned by order, so writing them in buckets takes no further shuffle.
    """
    if current is None:
        return delta
    rows = current.repartition("order_id").withColumn("_new", F.lit(False)).unionByName(delta.withColumn("_new", F.lit(True)))
    newest = F.max(F.struct("last_ingestion_date", "_new", *ORDER_VALUES[1:])).alias("_newest")
    # Rows without an order id belong to different orders, so each delivery's stays.
    unknown = F.when(F.col("order_id").isNull(), F.col("last_ingestion_date")).alias("_unknown")
    merged = rows.groupBy("order_id", unknown).agg(newest, F.min("first_ingestion_date").alias("first_ingestion_date"))
    return merged.select("order_id", *[F.col(f"_newest.{c}").alias(c) for c in ORDER_VALUES[1:]],
                         "first_ingestion_date", F.col("_newest.last_ingestion_date").alias("last_ingestion_date"))


def replace_by_key(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Current rows whose key is not updated, plus the updated rows."""
    if current is None:
        return updates
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)


def best_row_struct() -> list[str]:
    """Fields of the state kept per order while streaming: date first, then preference."""
    return ["ingestion_date", *ORDER_PREFERENCE]
