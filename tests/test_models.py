"""Held-out quality of the two models, and that they never train on test orders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake.operators import models
from marketlake.plans import analytics


@pytest.fixture(scope="module")
def marts(spark):
    return analytics.load_marts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def _auc(scored, label, p):
    test = scored.where("is_test").select(F.col(label).cast("double").alias("label"),
                                          F.col(p).alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)


def test_late_delivery_model_beats_floor(spark, marts, tmp_path):
    scored = models.late_delivery_model(marts, str(tmp_path / "late")).cache()
    assert scored.columns == ["order_id", "late", "is_test", "p_late"]
    assert scored.where("p_late < 0 OR p_late > 1").count() == 0
    assert _auc(scored, "late", "p_late") >= 0.70
    assert any((tmp_path / "late").iterdir())


def test_review_model_beats_floor(spark, marts, tmp_path):
    scored = models.review_score_model(marts, str(tmp_path / "review")).cache()
    assert scored.columns == ["order_id", "low", "is_test", "p_low"]
    assert _auc(scored, "low", "p_low") >= 0.60


def test_examples_split_on_purchase_date(spark, marts):
    ex = models.late_examples(marts)
    assert "delivered_ts" not in ex.columns and "delay_days" not in ex.columns
    wrong = ex.join(marts.fact_orders.select("order_id", "purchase_ts"), "order_id").where(
        F.col("is_test") != (F.to_date("purchase_ts") >= F.lit(dt.date(2026, 1, 1))))
    assert wrong.count() == 0


def test_fitting_and_scoring_share_saved_examples(spark):
    rows = [(f"o{i}", i % 3 == 0, i % 5 == 0, float(i % 7)) for i in range(60)]
    examples = spark.createDataFrame(rows, "order_id string, low boolean, is_test boolean, days double")
    scored, _ = models.fit_and_score(examples, "low", ["days"], [], None, "p_low")
    assert scored.inputFiles() and all("/examples/" in f for f in scored.inputFiles())
    assert sorted((r.order_id, r.low, r.is_test) for r in scored.collect()) == sorted(r[:3] for r in rows)
