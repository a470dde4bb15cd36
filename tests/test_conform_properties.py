"""Conforming rules against a plain-Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.functions.conform import conform_double, conform_int, lenient_time, strict_time

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_double(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def py_int(text):
    value = py_double(text)
    if value is None:
        return None
    truncated = math.trunc(value)
    return truncated if -2**31 <= truncated <= 2**31 - 1 else None


def py_time(text, lenient):
    if text is None:
        return None
    pattern = (r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?" if lenient
               else r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
    m = re.fullmatch(pattern, text, flags=re.ASCII)
    if not m:
        return None
    y, mo, d = (int(m.group(i)) for i in (1, 2, 3))
    h, mi, s = (int(m.group(i)) if m.group(i) else 0 for i in (4, 5, 6))
    frac = (m.group(7) or ".")[1:7] if lenient else ""
    micro = int(frac.ljust(6, "0")) if frac else 0
    try:
        return dt.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None


numbers = (st.text(alphabet="0123456789+-.eE ,", max_size=12) | st.integers(-5 * 10**9, 5 * 10**9).map(str)
           | st.sampled_from(["1e400", "-1e400", "1e-400", "2147483647.9", "-2147483648.9", "2147483648"]))
dates = st.builds(lambda y, mo, d, h, mi, s, sep, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
                  st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                  st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "  ", "/"]),
                  st.sampled_from(["", ".5", ".123456", ".1234567", "."]))
times = dates | dates.map(lambda t: t[:10]) | st.text(alphabet="0123456789-: T.", max_size=22)

RUN = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _check(spark, values, spark_fn, py_fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(spark_fn("v")).collect()]
    want = [py_fn(v) for v in values]
    assert got == want, [(v, g, w) for v, g, w in zip(values, got, want) if g != w][:5]


@RUN
@given(st.lists(numbers | st.none(), min_size=200, max_size=200))
def test_numbers(spark, values):
    _check(spark, values, conform_double, py_double)
    _check(spark, values, conform_int, py_int)


@RUN
@given(st.lists(times | st.none(), min_size=300, max_size=300))
def test_times(spark, values):
    _check(spark, values, strict_time, lambda v: py_time(v, False))
    _check(spark, values, lenient_time, lambda v: py_time(v, True))
