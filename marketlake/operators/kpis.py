"""Business measures over the star schema.

Definitions used throughout:

* GMV is the sum of item price (not freight), exact to the cent as
  ``decimal(18,2)``.  Order counts are distinct counts, so they do not add up
  across groups.
* State, city and region are the customer's; category is the product's
  reporting category ('unknown' when the product is missing).  NULL group
  values form their own group.
* Lead days run from purchase date to delivered date; delay days from the
  estimated date to the delivered date; late means delay > 0.  Orders without
  those times are left out of numerator and denominator.
* Order-level measures grouped by seller or category count each order once
  per group: items are reduced to distinct (order, group) pairs first.

All measures are grouped aggregates (partial aggregation before the shuffle).
Windows without a partition key only ever run over already-aggregated rows
whose number is bounded by the domain (regions, categories, payment types).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.conform import (conform_double, conform_int, month_start, normalize_status,
                                          strict_time)
from marketlake.operators.marts import MONEY, Marts, greatest_per_key
from marketlake.operators.ranking import cumulative_rank, top_k_per_group


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _gmv(price: str = "price") -> Column:
    return F.coalesce(F.sum(F.col(price).try_cast(MONEY)), F.lit(0).try_cast(MONEY)).try_cast(MONEY)


def with_category(m: Marts, rows: DataFrame) -> DataFrame:
    """``rows``, which have a product id, with the product's category."""
    prod = m.dim_product.select("product_id", "category")
    return rows.join(prod, "product_id", "left").withColumn("category", F.coalesce("category", F.lit("unknown")))


def items_enriched(m: Marts) -> DataFrame:
    """Item facts with the customer's geography and the product's category."""
    cust = m.dim_customer.select("customer_id", "state", "city", "region")
    return with_category(m, m.fact_order_items.join(cust, "customer_id", "left"))


def orders_enriched(m: Marts) -> DataFrame:
    cust = m.dim_customer.select("customer_id", "customer_unique_id", "state", "city", "region")
    return m.fact_orders.join(cust, "customer_id", "left")


def kpi_gmv_orders(m: Marts) -> DataFrame:
    return (items_enriched(m).groupBy("purchase_month", "state", "category")
            .agg(_gmv().alias("gmv"), F.count_distinct("order_id").alias("n_orders")))


def kpi_lead_time(m: Marts) -> DataFrame:
    return (orders_enriched(m).where(F.col("lead_days").isNotNull())
            .groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.avg("lead_days").cast("double").alias("avg_lead_days")))


def _late_counts(df: DataFrame, *by: str) -> DataFrame:
    return (df.where(F.col("delay_days").isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_delivered"),
                 F.count_if(F.col("delay_days") > 0).alias("n_late"))
            .withColumn("late_rate", _ratio(F.col("n_late"), F.col("n_delivered"))))


def kpi_late_rate(m: Marts) -> DataFrame:
    return _late_counts(orders_enriched(m), "state")


def late_rate_by_month_region(m: Marts) -> DataFrame:
    return _late_counts(orders_enriched(m), "purchase_month", "region")


def _category_pairs(m: Marts) -> DataFrame:
    """Distinct (order, category) pairs carrying the order's review totals."""
    pairs = with_category(m, m.fact_order_items).select("order_id", "category").distinct()
    reviews = m.fact_orders.select("order_id", "review_sum", "review_count")
    return pairs.join(reviews, "order_id", "left")


def kpi_review_score(m: Marts) -> DataFrame:
    return (_category_pairs(m).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.coalesce(F.sum("review_count"), F.lit(0)).cast("long").alias("n_reviews"),
                 F.sum("review_sum").alias("_sum"))
            .withColumn("avg_score", _ratio(F.col("_sum"), F.col("n_reviews")))
            .drop("_sum"))


def kpi_freight(m: Marts) -> DataFrame:
    return (items_enriched(m).where(F.col("freight_value").isNotNull())
            .groupBy("region", "category")
            .agg(F.count(F.lit(1)).alias("n_items"), _gmv("freight_value").alias("total_freight"))
            .withColumn("avg_freight", _ratio(F.col("total_freight"), F.col("n_items"))))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payments by type and installments, with each group's share of all value.

    ``payments`` are raw rows of one delivery; exact repeats count once.
    """
    rows = payments.distinct().select(
        "payment_type",
        conform_int("payment_installments").alias("installments"),
        conform_double("payment_value").try_cast(MONEY).alias("_value"))
    groups = (rows.groupBy("payment_type", "installments")
              .agg(F.count(F.lit(1)).alias("n_payments"),
                   F.coalesce(F.sum("_value"), F.lit(0).try_cast(MONEY)).try_cast(MONEY).alias("total_value")))
    everything = Window.partitionBy()
    return groups.withColumn("value_share",
                             _ratio(F.col("total_value"), F.sum("total_value").over(everything)))


def installments_by_value_band(payments: DataFrame) -> DataFrame:
    rows = (payments.distinct().where(F.col("payment_type") == "credit_card")
            .select(conform_double("payment_value").alias("v"),
                    conform_int("payment_installments").alias("n"))
            .where(F.col("v").isNotNull() & F.col("n").isNotNull()))
    v = F.col("v")
    band = (F.when(v < 0, None).when(v < 50, "0-50").when(v < 100, "50-100")
            .when(v < 200, "100-200").when(v < 500, "200-500").otherwise("500+"))
    return (rows.withColumn("band", band).where(F.col("band").isNotNull())
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.avg("n").cast("double").alias("avg_installments"),
                 F.count_if(F.col("n") <= 1).alias("_single"))
            .withColumn("share_single", _ratio(F.col("_single"), F.col("n_payments")))
            .drop("_single"))


def most_delayed_regions(m: Marts, k: int = 5) -> DataFrame:
    late = orders_enriched(m).where(F.col("is_late") & F.col("region").isNotNull())
    by_region = late.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_late"), F.avg("delay_days").cast("double").alias("avg_delay_days"))
    w = Window.orderBy(F.desc("avg_delay_days"), F.asc("region"))
    return (by_region.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def category_gmv(m: Marts) -> DataFrame:
    return with_category(m, m.fact_order_items).groupBy("category").agg(_gmv().alias("gmv"))


def revenue_vs_satisfaction(m: Marts, k: int = 10) -> DataFrame:
    scores = kpi_review_score(m).select("category", "avg_score")
    both = category_gmv(m).join(scores, "category", "full")
    by_gmv = Window.orderBy(F.desc("gmv"), F.asc("category"))
    # Categories without a score get no score rank: they sort after all scored ones.
    by_score = Window.orderBy(F.col("avg_score").isNull(), F.asc("avg_score"), F.asc("category"))
    ranked = both.select(
        "category", "gmv", "avg_score",
        F.row_number().over(by_gmv).cast("int").alias("gmv_rank"),
        F.when(F.col("avg_score").isNotNull(), F.row_number().over(by_score)).cast("int")
        .alias("score_rank"))
    return ranked.where((F.col("gmv_rank") <= k) | (F.col("score_rank") <= k))


def review_drivers(m: Marts) -> DataFrame:
    """Mean score per band of freight and of lead days, and each driver's correlation.

    The order facts are read once.  Sums, squares and products per band are enough for the
    correlation over all bands of a driver.
    """
    driver = lambda name, value, width, most: F.struct(
        F.lit(name).alias("driver"), F.col(value).cast("double").alias("value"),
        F.least(F.floor(F.col(value) / width), F.lit(most)).cast("int").alias("band"))
    rows = m.fact_orders.where(F.col("review_count") > 0).select(
        (F.col("review_sum") / F.col("review_count")).alias("score"), "review_sum", "review_count",
        F.explode(F.array(driver("freight", "items_freight", 10, 10), driver("lead_days", "lead_days", 5, 8))).alias("d"))
    v, s = F.col("d.value"), F.col("score") - 3  # near the middle of the scale, so that squares stay small
    bands = rows.where(v.isNotNull()).groupBy("d.driver", "d.band").agg(
        F.count(F.lit(1)).alias("n_orders"), _ratio(F.sum("review_sum"), F.sum("review_count")).alias("avg_score"),
        *(F.sum(x).alias(name) for name, x in {"v": v, "s": s, "vv": v * v, "ss": s * s, "vs": v * s}.items()),
        F.min(v).alias("v0"), F.max(v).alias("v1"), F.min(s).alias("s0"), F.max(s).alias("s1"))
    whole = Window.partitionBy("driver")
    n, total = F.sum("n_orders").over(whole), lambda c: F.sum(c).over(whole)
    spread = lambda a, b: total(a + b) - total(a) * total(b) / n
    varies = (F.min("v0").over(whole) < F.max("v1").over(whole)) & (F.min("s0").over(whole) < F.max("s1").over(whole))
    corr = F.when(varies, F.round(F.try_divide(spread("v", "s"), F.sqrt(spread("v", "v") * spread("s", "s"))), 6))
    return bands.select("driver", "band", "n_orders", "avg_score", corr.alias("corr"))


def performance_over_time(m: Marts) -> DataFrame:
    """Monthly GMV and orders at detail, state and overall level, with the previous month.

    Items are reduced to one row per order and category.  As an order has one customer,
    orders per state and overall are counted on rows that stand for whole orders.
    """
    keys = ["purchase_month", "state", "city", "category"]
    total = F.sum("gmv").try_cast(MONEY).alias("gmv")
    of_order = ["order_id", "purchase_month", "customer_id"]
    parts = with_category(m, m.fact_order_items).groupBy(*of_order, "category").agg(_gmv().alias("gmv"))
    place = m.dim_customer.select("customer_id", "state", "city")
    detail = parts.join(place, "customer_id", "left").groupBy(*keys).agg(total, F.count(F.lit(1)).alias("n_orders"))
    states = parts.groupBy(*of_order).agg(total).join(place, "customer_id", "left").groupBy("purchase_month", "state").agg(
        total, F.count(F.lit(1)).alias("n_orders"))
    everything = states.groupBy("purchase_month").agg(total, F.sum("n_orders").alias("n_orders"))
    levels = {"detail": detail, "state": states, "all": everything}
    grouped = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [rows.withColumn("level", F.lit(level)) for level, rows in levels.items()])
    month_index = F.year("purchase_month") * 12 + F.month("purchase_month")
    series = Window.partitionBy("level", "state", "city", "category").orderBy("_m").rangeBetween(-1, -1)
    return (grouped.withColumn("_m", month_index)
            .withColumn("prev_gmv", F.max("gmv").over(series))
            .withColumn("gmv_change", (F.col("gmv") - F.col("prev_gmv")).try_cast(MONEY))
            .select("level", *keys, "gmv", "n_orders", "prev_gmv", "gmv_change"))


def _order_groups(items: DataFrame, m: Marts, by: list[str]) -> DataFrame:
    """Items reduced to one row per (order, group), carrying the order's facts.

    Group-level measures then count each order once per group, and the number
    of pairs in a group is its distinct order count.
    """
    pairs = items.groupBy("order_id", *by).agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.col("price").try_cast(MONEY)).alias("_gmv"),
        F.sum("freight_value").alias("_freight"),
        F.count("freight_value").alias("_n_freight"))
    facts = m.fact_orders.select("order_id", "lead_days", "delay_days", "review_sum", "review_count")
    return pairs.join(facts, "order_id", "left")


def _order_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("_items").cast("long").alias("n_items"),
        F.coalesce(F.sum("_gmv"), F.lit(0).try_cast(MONEY)).try_cast(MONEY).alias("gmv"),
        F.avg("lead_days").cast("double").alias("avg_lead_days"),
        _ratio(F.count_if(F.col("delay_days") > 0), F.count("delay_days")).alias("late_rate"),
        _ratio(F.sum("review_sum"), F.sum("review_count")).alias("avg_score"),
        _ratio(F.sum("_freight"), F.sum("_n_freight")).alias("avg_freight"),
    ]


def seller_scorecard(m: Marts) -> DataFrame:
    # Sellers join last: joining them to items would bring all lines of a large seller together.
    sellers = m.dim_seller.select("seller_id", F.col("state").alias("seller_state"))
    return (_order_groups(m.fact_order_items, m, ["seller_id"])
            .groupBy("seller_id").agg(*_order_measures())
            .join(sellers, "seller_id", "left")
            .select("seller_id", "seller_state", "n_orders", "n_items", "gmv", "avg_lead_days",
                    "late_rate", "avg_score"))


def category_scorecard(m: Marts) -> DataFrame:
    return (_order_groups(with_category(m, m.fact_order_items), m, ["category"])
            .groupBy("category").agg(*_order_measures())
            .select("category", "n_orders", "n_items", "gmv", "avg_freight", "late_rate", "avg_score"))


def customer_repeat_rate(m: Marts) -> DataFrame:
    """Share of buyers (person ids) with two or more kept orders, by their latest state."""
    orders = m.fact_orders.join(
        m.dim_customer.select("customer_id", "customer_unique_id", "state"), "customer_id", "inner")
    buyers = orders.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.max(F.struct("purchase_ts", "order_id", "state")).alias("_last"))
    return (buyers.groupBy(F.col("_last.state").alias("state"))
            .agg(F.count(F.lit(1)).alias("n_buyers"), F.count_if(F.col("_orders") >= 2).alias("n_repeat"))
            .withColumn("repeat_rate", _ratio(F.col("n_repeat"), F.col("n_buyers"))))


def freight_share_by_category(m: Marts) -> DataFrame:
    items = with_category(m, m.fact_order_items).where(
        F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    return (items.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_items"), _gmv("price").alias("total_price"),
                 _gmv("freight_value").alias("total_freight"))
            .withColumn("freight_share", _ratio(F.col("total_freight"),
                                                F.col("total_price") + F.col("total_freight"))))


def top_products_by_gmv(m: Marts, k: int = 3) -> DataFrame:
    per_product = with_category(m, m.fact_order_items.groupBy("product_id").agg(
        _gmv().alias("gmv"), F.count(F.lit(1)).alias("n_items")))
    ranked = top_k_per_group(per_product, ["category"], [F.desc("gmv"), F.asc("product_id")], k,
                             salt_key=["product_id"])
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "gmv", "n_items")


def seller_concentration(m: Marts) -> DataFrame:
    """All sellers ranked by GMV with cumulative GMV and its share of the total."""
    per_seller = m.fact_order_items.groupBy("seller_id").agg(_gmv().alias("gmv"))
    ranked = cumulative_rank(per_seller, [F.desc("gmv"), F.asc("seller_id")], {"cum_gmv": "gmv"})
    return ranked.select("rank", "seller_id", "gmv", F.col("cum_gmv").try_cast(MONEY).alias("cum_gmv"),
                         _ratio(F.col("cum_gmv"), F.col("total_cum_gmv")).alias("cum_share"))


def order_status_funnel(kept: DataFrame) -> DataFrame:
    """Kept orders by purchase month and normalized status, with the month's share."""
    counts = (kept.select(month_start("purchase_ts").alias("purchase_month"),
                          normalize_status("order_status").alias("order_status"))
              .groupBy("purchase_month", "order_status").agg(F.count(F.lit(1)).alias("n_orders")))
    month = Window.partitionBy("purchase_month")
    return counts.withColumn("share", _ratio(F.col("n_orders"), F.sum("n_orders").over(month)))


def cross_state_shipments(m: Marts) -> DataFrame:
    items = (m.fact_order_items
             .join(m.dim_seller.select("seller_id", F.col("state").alias("seller_state")), "seller_id", "left")
             .join(m.dim_customer.select("customer_id", F.col("state").alias("customer_state")),
                   "customer_id", "left"))
    return (_order_groups(items, m, ["seller_state", "customer_state"])
            .groupBy("seller_state", "customer_state").agg(*_order_measures())
            .select("seller_state", "customer_state", "n_items", "n_orders", "avg_lead_days", "late_rate"))


def payment_reconciliation(m: Marts) -> DataFrame:
    """Per purchase month: orders whose payments equal items plus freight, to the cent.

    An order is ``matched`` when its payments sum to its item price plus
    freight, ``mismatched`` when they differ, and ``unpaid`` when it has no
    payment row.  Totals show how much the two sides differ.
    """
    billed = (F.col("items_price") + F.col("items_freight")).try_cast(MONEY)
    paid = F.col("payment_value")
    return (m.fact_orders.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(paid.isNotNull() & (paid == billed)).alias("n_matched"),
        F.count_if(paid.isNotNull() & (paid != billed)).alias("n_mismatched"),
        F.count_if(paid.isNull()).alias("n_unpaid"),
        F.sum(billed).try_cast(MONEY).alias("billed"),
        F.coalesce(F.sum(paid), F.lit(0).try_cast(MONEY)).try_cast(MONEY).alias("paid"))
        .withColumn("match_rate", _ratio(F.col("n_matched"), F.col("n_orders"))))


def delivery_stage_times(kept: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Where delivery time goes, per customer state, in hours.

    Over kept orders with all four times (purchase, approval, hand-off to the
    carrier, delivery): mean approval wait, seller handling (approval to
    carrier), carrier transit (carrier to customer) and the total, plus how
    many orders have a stage that runs backwards in time.
    """
    def hours(start: str, end: str) -> Column:
        return F.expr(f"timestampdiff(SECOND, {start}, {end})") / 3600.0
    timed = kept.where(F.col("purchase_ts").isNotNull() & F.col("approved_ts").isNotNull()
                       & F.col("carrier_ts").isNotNull() & F.col("delivered_ts").isNotNull())
    stages = timed.select(
        "customer_id",
        hours("purchase_ts", "approved_ts").alias("_approval"),
        hours("approved_ts", "carrier_ts").alias("_handling"),
        hours("carrier_ts", "delivered_ts").alias("_transit"),
        hours("purchase_ts", "delivered_ts").alias("_total"))
    with_state = stages.join(dim_customer.select("customer_id", "state"), "customer_id", "left")
    backwards = (F.col("_approval") < 0) | (F.col("_handling") < 0) | (F.col("_transit") < 0)
    return with_state.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("_approval").alias("avg_approval_hours"),
        F.avg("_handling").alias("avg_handling_hours"),
        F.avg("_transit").alias("avg_transit_hours"),
        F.avg("_total").alias("avg_total_hours"),
        F.count_if(backwards).alias("n_out_of_order"))


def review_answer_time(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, the share answered, and hours from creation to answer.

    ``reviews`` are raw rows of one delivery, reduced to distinct
    (review_id, order_id) like the facts; times are strict, and an answer
    time before the creation time is counted but left out of the mean.
    """
    others = [c for c in reviews.columns if c not in ("review_id", "order_id", "ingestion_date")]
    one = greatest_per_key(reviews, ["review_id", "order_id"], others).select(
        conform_int("review_score").alias("review_score"),
        strict_time("review_creation_date").alias("_created"),
        strict_time("review_answer_timestamp").alias("_answered"))
    hours = F.expr("timestampdiff(SECOND, _created, _answered)") / 3600.0
    answered = F.col("_created").isNotNull() & F.col("_answered").isNotNull()
    return one.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(answered).alias("n_answered"),
        F.avg(F.when(answered & (hours >= 0), hours)).alias("avg_answer_hours"),
        F.count_if(answered & (hours < 0)).alias("n_answered_before_created"))
