"""Both facts over all deliveries: the newest row of each key, kept up to date.

Deliveries may be partial.  Of each item, payment and review the row of the newest
delivery that has it counts.  These rows are kept as delivered, also while their order
is unknown, so that they count as soon as it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.conform import conform_int
from marketlake.operators.marts import greatest_per_key, item_facts, order_facts

_ITEM_VALUES = ["ingestion_date", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "order_item_id"]


def newest_items(items: DataFrame) -> DataFrame:
    """One row per order and conformed item number; among repeats of a delivery the greatest by raw text."""
    keyed = items.withColumn("_item_no", conform_int("order_item_id"))
    return greatest_per_key(keyed, ["order_id", "_item_no"], _ITEM_VALUES).drop("_item_no")


def newest_payments(payments: DataFrame) -> DataFrame:
    """The distinct rows of each payment in the newest delivery that has it."""
    of_payment = Window.partitionBy("order_id", "payment_sequential")
    return payments.distinct().withColumn("_newest", F.max("ingestion_date").over(of_payment)).where(
        F.col("ingestion_date") == F.col("_newest")).drop("_newest")


def newest_reviews(reviews: DataFrame) -> DataFrame:
    """Score and delivery date of each review of an order; among repeats of a delivery the greatest score."""
    return greatest_per_key(reviews, ["review_id", "order_id"], ["ingestion_date", "review_score"])


NEWEST = {"order_items": newest_items, "order_payments": newest_payments, "order_reviews": newest_reviews}
#: The columns that the facts need of each table.
COLUMNS = {
    "order_items": ["order_id", *_ITEM_VALUES],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "ingestion_date"],
    "order_reviews": ["review_id", "order_id", "review_score", "ingestion_date"],
}


def facts(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The item fact and the order fact of ``orders``, rows of the current-orders table."""
    kept = orders.select(
        "order_id", "customer_id", "order_status", F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_delivered_customer_date").alias("delivered_ts"), F.col("order_estimated_delivery_date").alias("estimated_ts"))
    lines = item_facts(kept, items)
    dates = orders.select("order_id", "last_ingestion_date")
    return lines, order_facts(kept, lines, payments, reviews).join(dates, "order_id")


_FIGURES = {"n_orders": T.LongType(), "gmv": T.DecimalType(18, 2), "n_late": T.LongType()}
MONTHLY_CHANGES = [T.StructField("purchase_month", T.DateType()), *(T.StructField(c, t) for c, t in _FIGURES.items())]


def monthly_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """By how much each month's orders, sales and late orders grew, from the order facts that changed."""
    signed = lambda facts, sign: facts.select(
        "purchase_month", F.lit(sign).alias("n_orders"), (sign * F.col("items_price")).alias("gmv"),
        F.when(F.col("is_late"), sign).otherwise(0).alias("n_late"))
    rows = signed(after, 1) if before is None else signed(after, 1).unionByName(signed(before, -1))
    sums = rows.groupBy("purchase_month").agg(*(F.sum(c).cast(t).alias(c) for c, t in _FIGURES.items()))
    return sums.where(" or ".join(f"{c} <> 0" for c in _FIGURES))


def figures_over_time(changes: DataFrame) -> DataFrame:
    """The figures after each delivery that changed a month, and those before it, from all its changes so far."""
    so_far = Window.partitionBy("purchase_month").orderBy("ingestion_date")
    new = {c: F.sum(c).over(so_far).cast(t) for c, t in _FIGURES.items()}
    return changes.select("ingestion_date", "purchase_month", *(v.alias(c) for c, v in new.items()),
                          *((v - F.col(c)).cast(_FIGURES[c]).alias(f"old_{c}") for c, v in new.items()))
