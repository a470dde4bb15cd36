"""Business questions and the dashboard tables against their reference SQL, and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from marketlake.plans import ingest
from marketlake.plans import questions as jobs
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["overdue_open_orders", "customer_retention_cohorts", "delivery_distance_effect",
                                  "low_review_words", "publish_kpi_tables"])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_reference_sql(spark, request, scale, name):
    source = request.getfixturevalue(scale)
    assert_matches(getattr(jobs, name)(spark, source), getattr(jobs, name.upper() + "_SQL"), source)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_bronze_geolocation_matches_reference_sql(spark, request, scale):
    source = request.getfixturevalue(scale)
    assert_matches(ingest.bronze_geolocation(spark, source), ingest.BRONZE_GEOLOCATION_SQL, source)
