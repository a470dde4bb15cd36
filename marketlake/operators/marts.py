"""The star schema: four dimensions and two facts of one delivery.

Inputs are the raw text rows of one delivery (``Snapshot``); every rule that
picks among repeated rows compares raw text, so the marts are computed from
raw rows and conformed here.

Duplicates are resolved with ``max(struct(...))`` per key: an aggregate with
map-side partial aggregation, so a key holding a large share of the rows is
combined inside each map task instead of landing whole in one reducer.
Items, payments and reviews are each reduced to one row per order before they
meet the orders, so no total is ever multiplied by a join.  Dimension lookups
are left joins; Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, with AQE
splitting skewed keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.conform import (conform_double, conform_int, lenient_time,
                                          month_start, normalize_city, normalize_status,
                                          strict_time, trim_space)

MONEY = "decimal(18,2)"

# Tie-break of repeated rows of one order: the greatest raw text of these
# columns, compared in this order, NULL lowest.
ORDER_PREFERENCE = (
    "order_status", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date", "customer_id",
    "order_purchase_timestamp",
)


@dataclass(frozen=True)
class Snapshot:
    """Raw rows of one delivery, plus the state -> region lookup."""
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    category_translation: DataFrame
    state_regions: DataFrame


@dataclass(frozen=True)
class Marts:
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    dim_calendar: DataFrame
    fact_order_items: DataFrame
    fact_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_seller": self.dim_seller,
                "dim_product": self.dim_product, "dim_calendar": self.dim_calendar,
                "fact_order_items": self.fact_order_items, "fact_orders": self.fact_orders}


def greatest_per_key(df: DataFrame, key: list[str], others: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``others`` (raw text, in order, NULL lowest)."""
    best = df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in others])


def reduce_orders(orders: DataFrame, by: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Valid orders (purchase time conforms), one row per ``by`` by the preference rule.

    Returns raw text of every order column plus the conformed times.
    """
    valid = orders.where(strict_time("order_purchase_timestamp").isNotNull())
    reduced = greatest_per_key(valid, list(by), list(ORDER_PREFERENCE))
    return reduced.withColumns({
        "purchase_ts": strict_time("order_purchase_timestamp"),
        "approved_ts": strict_time("order_approved_at"),
        "carrier_ts": strict_time("order_delivered_carrier_date"),
        "delivered_ts": strict_time("order_delivered_customer_date"),
        "estimated_ts": strict_time("order_estimated_delivery_date"),
    })


def kept_orders(snap: Snapshot) -> DataFrame:
    return reduce_orders(snap.orders)


def fact_order_items(snap: Snapshot, kept: DataFrame | None = None) -> DataFrame:
    """One row per item line (order_id, conformed item number) of a kept order."""
    return item_facts(kept_orders(snap) if kept is None else kept, snap.order_items)


def item_facts(kept: DataFrame, raw_items: DataFrame) -> DataFrame:
    """The item fact of the given orders; items of other orders are left out."""
    items = raw_items.withColumn("_item_no", conform_int("order_item_id"))
    others = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
              "order_item_id"]
    best = greatest_per_key(items, ["order_id", "_item_no"], others)
    orders = kept.select("order_id", "customer_id", "purchase_ts")
    return best.join(orders, "order_id", "inner").select(
        "order_id",
        F.col("_item_no").alias("order_item_id"),
        "product_id", "seller_id", "customer_id", "purchase_ts",
        month_start("purchase_ts").alias("purchase_month"),
        lenient_time("shipping_limit_date").alias("shipping_limit_date"),
        conform_double("price").alias("price"),
        conform_double("freight_value").alias("freight_value"),
    )


def _money_sum(c: str) -> Column:
    return F.sum(F.col(c).try_cast(MONEY))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: distinct raw payment rows and the sum of their values."""
    return (payments.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(conform_double("payment_value").try_cast(MONEY)).alias("payment_value")))


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: count and sum of scores 1..5 over distinct (review_id, order_id).

    Among repeats the row with the greatest raw text counts.  The score is compared
    first, so its maximum is all that is needed of these rows.
    """
    one = reviews.groupBy("review_id", "order_id").agg(F.max("review_score").alias("review_score"))
    scored = one.withColumn("_score", conform_int("review_score")).where(F.col("_score").between(1, 5))
    return scored.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("_score").cast("long").alias("review_sum"))


def fact_orders(snap: Snapshot, kept: DataFrame | None = None,
                items: DataFrame | None = None) -> DataFrame:
    """One row per kept order with item, payment and review totals, lead and delay days."""
    kept = kept_orders(snap) if kept is None else kept
    items = fact_order_items(snap, kept) if items is None else items
    return order_facts(kept, items, snap.order_payments, snap.order_reviews)


def order_facts(kept: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The order fact from orders, their item facts, and raw payments and reviews."""
    item_totals = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        _money_sum("price").alias("items_price"),
        _money_sum("freight_value").alias("items_freight"))
    zero = F.lit(0).try_cast(MONEY)
    lead = F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts"))
    delay = F.datediff(F.to_date("delivered_ts"), F.to_date("estimated_ts"))
    return (kept
            .join(item_totals, "order_id", "left")
            .join(payment_totals(payments), "order_id", "left")
            .join(review_totals(reviews), "order_id", "left")
            .select(
                "order_id", "customer_id",
                normalize_status("order_status").alias("order_status"),
                "purchase_ts",
                month_start("purchase_ts").alias("purchase_month"),
                "delivered_ts", "estimated_ts",
                F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                F.coalesce("items_price", zero).try_cast(MONEY).alias("items_price"),
                F.coalesce("items_freight", zero).try_cast(MONEY).alias("items_freight"),
                F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"),
                F.col("payment_value").try_cast(MONEY).alias("payment_value"),
                F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
                F.coalesce("review_sum", F.lit(0)).cast("long").alias("review_sum"),
                lead.cast("int").alias("lead_days"),
                delay.cast("int").alias("delay_days"),
                (delay > 0).alias("is_late")))


def _regions(state_regions: DataFrame) -> DataFrame:
    return greatest_per_key(state_regions, ["state"], ["region"])


def dim_customer(snap: Snapshot) -> DataFrame:
    """One row per customer id, with normalized city and the state's region."""
    best = greatest_per_key(snap.customers, ["customer_id"],
                            ["customer_unique_id", "customer_zip_code_prefix", "customer_city",
                             "customer_state"])
    return (best.join(_regions(snap.state_regions),
                      best["customer_state"] == F.col("state"), "left")
            .select("customer_id", "customer_unique_id",
                    conform_int("customer_zip_code_prefix").alias("zip_code_prefix"),
                    normalize_city("customer_city").alias("city"),
                    F.col("customer_state").alias("state"), "region"))


def dim_seller(snap: Snapshot) -> DataFrame:
    """One row per seller id, with normalized city and the state's region."""
    best = greatest_per_key(snap.sellers, ["seller_id"],
                            ["seller_zip_code_prefix", "seller_city", "seller_state"])
    return (best.join(_regions(snap.state_regions), best["seller_state"] == F.col("state"), "left")
            .select("seller_id",
                    conform_int("seller_zip_code_prefix").alias("zip_code_prefix"),
                    normalize_city("seller_city").alias("city"),
                    F.col("seller_state").alias("state"), "region"))


def category_names(translation: DataFrame) -> DataFrame:
    """Trimmed category -> trimmed English name (one per category)."""
    t = translation.select(trim_space("product_category_name").alias("_cat"),
                           trim_space("product_category_name_english").alias("_english"))
    return greatest_per_key(t, ["_cat"], ["_english"])


def reporting_category(category: Column, english: Column) -> Column:
    """English name when translated, else the category text, else 'unknown'."""
    return F.coalesce(english, category, F.lit("unknown"))


def dim_product(snap: Snapshot) -> DataFrame:
    """One row per product id with its reporting category and physical measures."""
    measures = ["product_photos_qty", "product_weight_g", "product_length_cm",
                "product_height_cm", "product_width_cm"]
    others = ["product_category_name", "product_name_lenght", "product_description_lenght"] + measures
    best = greatest_per_key(snap.products, ["product_id"], others)
    names = category_names(snap.category_translation)
    joined = best.join(names, trim_space(best["product_category_name"]) == F.col("_cat"), "left")
    return joined.select(
        "product_id", "product_category_name",
        reporting_category(F.col("product_category_name"), F.col("_english")).alias("category"),
        *[conform_int(m).alias(m) for m in measures])


def dim_calendar(kept: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase date of kept orders."""
    bounds = kept.agg(F.min(F.to_date("purchase_ts")).alias("lo"),
                      F.max(F.to_date("purchase_ts")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("day_of_week"),
        F.trunc("date", "month").alias("month_start"))


class SnapshotMarts:
    """The star schema of a snapshot, each table planned on first use.

    Building a DataFrame costs plan analysis on the driver; a measure that
    reads two of the six tables only pays for those.  Shared inputs (kept
    orders, item facts) are planned once and reused by the facts built on them.
    Tables already published for the same snapshot are read instead of rebuilt.
    """

    def __init__(self, snap: Snapshot, published: dict[str, DataFrame] | None = None):
        self.snapshot = snap
        self.published = dict(published or {})

    def _table(self, name: str, build) -> DataFrame:
        return self.published[name] if name in self.published else build()

    @cached_property
    def kept(self) -> DataFrame:
        return kept_orders(self.snapshot)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._table("fact_order_items", lambda: fact_order_items(self.snapshot, self.kept))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._table("fact_orders",
                           lambda: fact_orders(self.snapshot, self.kept, self.fact_order_items))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._table("dim_customer", lambda: dim_customer(self.snapshot))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._table("dim_seller", lambda: dim_seller(self.snapshot))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._table("dim_product", lambda: dim_product(self.snapshot))

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return self._table("dim_calendar", lambda: dim_calendar(self.kept))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MART_NAMES}


MART_NAMES = ("dim_customer", "dim_seller", "dim_product", "dim_calendar", "fact_order_items",
              "fact_orders")


def build_marts(snap: Snapshot) -> SnapshotMarts:
    return SnapshotMarts(snap)
