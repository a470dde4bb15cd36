"""Predictive models over the order facts, trained with Spark ML.

Both models are gradient-boosted trees inside a Spark ML pipeline (feature
assembly, categorical encoding, classifier), trained on orders purchased
before a cut-off date and scored on every example; later orders are the held
out test set.  Training is distributed like any Spark job; the fitted pipeline
is saved to a fresh folder per fit, so an earlier model is never overwritten.

* Review model: chance that a delivered, reviewed order gets a low review
  (mean score at most 2) from lead time, delay, freight, price and item count.
* Late model: chance that an order arrives after its estimated date, from
  facts known at purchase only: customer and seller geography, promised days,
  price, freight and item count.  Delivery times are never features.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.marts import Marts
from marketlake.session import shared_dir
from marketlake.sources import lake

TEST_FROM = dt.date(2026, 1, 1)


def _is_test(cut: dt.date) -> F.Column:
    return F.to_date("purchase_ts") >= F.lit(cut)


def review_examples(m: Marts, cut: dt.date = TEST_FROM) -> DataFrame:
    f = m.fact_orders.where((F.col("review_count") > 0) & F.col("lead_days").isNotNull())
    return f.select(
        "order_id",
        ((F.col("review_sum") / F.col("review_count")) <= 2).alias("low"),
        _is_test(cut).alias("is_test"),
        F.col("lead_days").cast("double").alias("lead_days"),
        F.coalesce(F.col("delay_days").cast("double"), F.lit(0.0)).alias("delay_days"),
        F.col("delay_days").isNull().cast("double").alias("delay_unknown"),
        F.col("items_freight").cast("double").alias("items_freight"),
        F.col("items_price").cast("double").alias("items_price"),
        F.col("n_items").cast("double").alias("n_items"))


def late_examples(m: Marts, cut: dt.date = TEST_FROM) -> DataFrame:
    f = m.fact_orders.where(F.col("delay_days").isNotNull())
    first_seller = (m.fact_order_items.groupBy("order_id")
                    .agg(F.min_by("seller_id", "order_item_id").alias("seller_id")))
    sellers = m.dim_seller.select("seller_id", F.col("state").alias("seller_state"),
                                  F.col("region").alias("seller_region"))
    customers = m.dim_customer.select("customer_id", F.col("state").alias("customer_state"),
                                      F.col("region").alias("customer_region"))
    unknown = F.lit("unknown")
    return (f.join(customers, "customer_id", "left")
            .join(first_seller, "order_id", "left")
            .join(sellers, "seller_id", "left")
            .select("order_id", F.col("is_late").alias("late"), _is_test(cut).alias("is_test"),
                    *[F.coalesce(c, unknown).alias(c) for c in
                      ("customer_state", "customer_region", "seller_state", "seller_region")],
                    F.datediff(F.to_date("estimated_ts"), F.to_date("purchase_ts")).cast("double")
                    .alias("promised_days"),
                    # Shipping inside one region or state is the strongest purchase-time signal.
                    F.coalesce((F.col("seller_region") == F.col("customer_region")).cast("double"),
                               F.lit(0.0)).alias("same_region"),
                    F.coalesce((F.col("seller_state") == F.col("customer_state")).cast("double"),
                               F.lit(0.0)).alias("same_state"),
                    F.col("items_price").cast("double").alias("items_price"),
                    F.col("items_freight").cast("double").alias("items_freight"),
                    F.col("n_items").cast("double").alias("n_items")))


def _pipeline(numeric: list[str], categorical: list[str], label: str) -> Pipeline:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=encoded,
                                    handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="features",
                                  handleInvalid="keep"))
    stages.append(GBTClassifier(featuresCol="features", labelCol=label, maxIter=30, maxDepth=4,
                                stepSize=0.1, seed=7))
    return Pipeline(stages=stages)


def fit_and_score(examples: DataFrame, label: str, numeric: list[str], categorical: list[str],
                  model_root: str | None, out: str) -> tuple[DataFrame, PipelineModel]:
    data = examples.withColumn("_label", F.col(label).cast("double"))
    # Saved first, as fitting and scoring read the examples several times.
    path = lake.write_version(data, f"{shared_dir(data.sparkSession)}/marketlake/models", "examples")
    data = data.sparkSession.read.schema(data.schema).parquet(path)
    train = data.where(~F.col("is_test"))
    model = _pipeline(numeric, categorical, "_label").fit(train)
    if model_root:
        model.save(f"{model_root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    scored = model.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select("order_id", F.col(label), "is_test", p.alias(out)), model


def review_score_model(m: Marts, model_root: str | None = None) -> DataFrame:
    numeric = ["lead_days", "delay_days", "delay_unknown", "items_freight", "items_price", "n_items"]
    scored, _ = fit_and_score(review_examples(m), "low", numeric, [], model_root, "p_low")
    return scored


def late_delivery_model(m: Marts, model_root: str | None = None) -> DataFrame:
    numeric = ["promised_days", "same_region", "same_state", "items_price", "items_freight", "n_items"]
    categorical = ["customer_state", "customer_region", "seller_state", "seller_region"]
    scored, _ = fit_and_score(late_examples(m), "late", numeric, categorical, model_root, "p_late")
    return scored
