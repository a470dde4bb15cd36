"""Staging: year/month backfill, load report, and versions that survive a failed load."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.contracts import ORDERS
from marketlake.sources import lake


def test_previous_version_stays_readable_when_a_load_fails(spark, tmp_path):
    area = str(tmp_path)
    first = lake.write_version(spark.createDataFrame([(1,)], "x int"), area, "t")
    lake.publish(spark, area, {"t": first})
    broken = spark.createDataFrame([(0,)], "x int").selectExpr("1 / x AS x")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises(Exception):
            path = lake.write_version(broken, area, "t")
            lake.publish(spark, area, {"t": path})
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r.x for r in lake.read_current(spark, area, "t").collect()] == [1]


def test_publish_switches_tables_together(spark, tmp_path):
    area = str(tmp_path)
    a = lake.write_version(spark.createDataFrame([(1,)], "x int"), area, "a")
    b = lake.write_version(spark.createDataFrame([(2,)], "x int"), area, "b")
    lake.publish(spark, area, {"a": a, "b": b}, database="unit_stg")
    assert lake.current_versions(spark, area) == {"a": a, "b": b}
    assert spark.table("unit_stg.b").first().x == 2
