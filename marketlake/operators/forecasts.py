"""Forecasts for planning: sales of the coming months, and delivery times to promise.

Both models are small tables of fitted numbers.  Each fit is saved to a fresh folder and read
back for the forecast, so an earlier model is never overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.marts import MONEY, Marts
from marketlake.operators.models import TEST_FROM

#: Months that a sales forecast learns from, and how many months it covers.
HISTORY_MONTHS, HORIZON_MONTHS = 12, 3
#: Share of orders that should arrive within the promised days.
IN_TIME = 0.9
#: Orders that a route needs to have a promise of its own.
LEAST_ORDERS = 100


def _saved(model: DataFrame, root: str) -> DataFrame:
    path = f"{root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write.parquet(path)
    return model.sparkSession.read.schema(model.schema).parquet(path)


def fit_sales(monthly: DataFrame, *cuts: F.Column) -> DataFrame:
    """For each cut, a month: each category's share of sales and the line that all sales follow.

    Only the ``HISTORY_MONTHS`` months before the cut count.  ``level`` is the line's height at the cut.
    """
    recent = monthly.select("*", F.explode(F.array(*cuts)).alias("cut")).where(
        (F.col("purchase_month") < F.col("cut"))
        & (F.col("purchase_month") >= F.add_months("cut", -HISTORY_MONTHS)))
    months = recent.groupBy("cut", "purchase_month").agg(F.sum("gmv").cast("double").alias("total")).withColumn(
        "x", F.months_between("purchase_month", "cut"))
    lines = months.groupBy("cut").agg(
        F.coalesce(F.regr_intercept("total", "x"), F.avg("total")).alias("level"),
        F.coalesce(F.regr_slope("total", "x"), F.lit(0.0)).alias("growth"))
    sold = recent.groupBy("cut", "category").agg(F.sum("gmv").cast("double").alias("sold"))
    share = F.try_divide("sold", F.sum("sold").over(Window.partitionBy("cut")))
    return sold.select("cut", "category", share.alias("share")).join(lines, "cut")


def category_sales_forecast(m: Marts, model_root: str) -> DataFrame:
    """Each category's sales for the next three months, and for the last three as they would have been forecast.

    The last three months are forecast from the sales before them only.
    """
    monthly = m.fact_order_items.join(m.dim_product.select("product_id", "category"), "product_id", "left").groupBy(
        F.coalesce("category", F.lit("unknown")).alias("category"), "purchase_month").agg(
        F.coalesce(F.sum(F.col("price").try_cast(MONEY)), F.lit(0)).cast(MONEY).alias("gmv"))
    latest = monthly.agg(F.max("purchase_month")).scalar()
    test, future = F.add_months(latest, 1 - HORIZON_MONTHS), F.add_months(latest, 1)
    model = _saved(fit_sales(monthly, test, future), model_root)
    months = F.sequence(test, F.add_months(latest, HORIZON_MONTHS), F.expr("INTERVAL 1 MONTH"))
    rows = monthly.select("category").distinct().select("category", F.explode(months).alias("purchase_month"))
    is_test = F.col("purchase_month") < future
    rows = rows.select("*", is_test.alias("is_test"), F.when(is_test, test).otherwise(future).alias("cut"))
    line = F.col("level") + F.col("growth") * F.months_between("purchase_month", "cut")
    return rows.join(monthly, ["category", "purchase_month"], "left").join(model, ["cut", "category"], "left").select(
        "category", "purchase_month", "is_test",
        F.when(F.col("is_test"), F.coalesce("gmv", F.lit(0).cast(MONEY))).alias("gmv"),
        F.greatest(F.coalesce(F.col("share") * line, F.lit(0.0)), F.lit(0.0)).alias("forecast_gmv"))


def promise_examples(m: Marts) -> DataFrame:
    """Delivered orders with what is known of their way at purchase: the customer's region and how far the goods go.

    ``route`` is that of the seller farthest off: in the customer's state, region, or elsewhere.
    """
    people = m.dim_customer.select("customer_id", "state", "region")
    orders = m.fact_orders.where("delay_days is not null").select(
        "order_id", "customer_id", "lead_days", (F.to_date("purchase_ts") >= F.lit(TEST_FROM)).alias("is_test")).join(
        people, "customer_id", "left")
    sellers = m.dim_seller.select("seller_id", F.col("state").alias("from_state"), F.col("region").alias("from_region"))
    places = m.fact_order_items.select("order_id", "seller_id").join(sellers, "seller_id", "left").groupBy("order_id").agg(
        F.collect_set(F.struct("from_state", "from_region")).alias("origins"))
    steps = F.transform("origins", lambda o: F.when(o["from_state"] == F.col("state"), 0).when(
        o["from_region"] == F.col("region"), 1).otherwise(2))
    return orders.join(places, "order_id", "left").select(
        "order_id", "lead_days", "is_test", F.coalesce("region", F.lit("unknown")).alias("region"),
        F.coalesce(F.array_max(steps), F.lit(2)).alias("route"))


def delivery_promise_model(m: Marts, model_root: str) -> DataFrame:
    """The days within which nine in ten orders of the same route and region arrived.

    A route and region with few orders takes the promise of its route, and that of all orders if need
    be.  Only orders bought before ``TEST_FROM`` are learnt from; without any, the promise is 0 days.
    """
    examples = promise_examples(m)
    model = _saved(examples.where("not is_test").rollup("route", "region").agg(
        F.count(F.lit(1)).alias("n_orders"), F.percentile_approx("lead_days", IN_TIME).alias("days")), model_root)
    enough = model.where(F.col("n_orders") >= LEAST_ORDERS)
    own = enough.where("region is not null").select("route", "region", F.col("days").alias("own"))
    route = enough.where("region is null and route is not null").select("route", F.col("days").alias("of_route"))
    overall = model.where("route is null").agg(F.max("days")).scalar()
    return examples.join(own, ["route", "region"], "left").join(route, "route", "left").select(
        "order_id", "lead_days", "is_test",
        F.greatest(F.coalesce("own", "of_route", overall, F.lit(0)), F.lit(0)).cast("int").alias("promised_days"))
