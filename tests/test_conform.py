"""Conforming rules on hand-picked values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions.conform import conform_double, conform_int, lenient_time, strict_time

TIMES = ["2018-01-02 03:04:05", "2018-01-02", "2018-01-02T03:04:05", "2018-02-30 00:00:00", "junk",
         "2018-01-02 03:04:60", "2018-01-02 03:04:05.123456789", " 2018-01-02 03:04:05", None, ""]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_int(spark, ansi):
    values = ["01234", "1.9", "abc", "", "3000000000", " 42 ", "-1.9", "12e3", "1.0", None, "2147483647",
              "-2147483648", "1,5", "+7"]
    assert _apply(spark, values, conform_int) == [1234, 1, None, None, None, 42, -1, 12000, 1, None,
                                                  2147483647, -2147483648, None, 7]


def test_double(spark, ansi):
    values = ["85.60", "85,60", " 12.5", "1e3", "NaN", "Infinity", "", None, ".5", "-0.25"]
    assert _apply(spark, values, conform_double) == [85.6, None, 12.5, 1000.0, None, None, None, None,
                                                     0.5, -0.25]


def test_strict_time(spark, ansi):
    got = _apply(spark, TIMES, strict_time)
    assert got == [dt.datetime(2018, 1, 2, 3, 4, 5)] + [None] * 9


def test_lenient_time(spark, ansi):
    got = _apply(spark, TIMES, lenient_time)
    assert got == [dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2018, 1, 2),
                   dt.datetime(2018, 1, 2, 3, 4, 5), None, None, None,
                   dt.datetime(2018, 1, 2, 3, 4, 5, 123456), None, None, None]


def test_times_do_not_depend_on_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        # 2018-11-04 00:30 did not exist in that zone (clocks jumped); a time without zone keeps it.
        got = _apply(spark, ["2018-11-04 00:30:00"], strict_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2018, 11, 4, 0, 30)]


def test_types(spark):
    df = spark.createDataFrame([("1",)], "v string").select(
        conform_int("v").alias("i"), conform_double("v").alias("d"), strict_time("v").alias("t"),
        lenient_time(F.col("v")).alias("l"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "timestamp_ntz",
                                                                     "timestamp_ntz"]


def test_a_trailing_line_break_is_not_part_of_a_time(spark):
    from marketlake.functions.conform import lenient_time, strict_time
    rows = spark.createDataFrame([("2025-01-01 10:00:00\n",), ("2025-01-01\n",), ("2025-01-01T10:00:00.5\n",)], "t string")
    assert [tuple(r) for r in rows.select(strict_time("t"), lenient_time("t")).collect()] == [(None, None)] * 3
