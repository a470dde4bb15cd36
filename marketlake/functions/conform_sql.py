"""The conforming rules of ``functions.conform`` written as DuckDB SQL text.

Used to state, in a second engine, what a query returns: reference SQL built
from these pieces runs over the same delivered tables registered as views.
"""

from __future__ import annotations

NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
STRICT = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
LENIENT = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?'"


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def as_double(x: str) -> str:
    t = trimmed(x)
    return (f"(CASE WHEN regexp_full_match({t}, {NUMBER}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def as_int(x: str) -> str:
    return f"TRY_CAST(trunc({as_double(x)}) AS INTEGER)"


def strict_time(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, {STRICT}) AND substr({x}, 18, 2) < '60' "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)")


def lenient_time(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, {LENIENT}) "
            f"AND (length({x}) = 10 OR substr({x}, 18, 2) < '60') "
            f"THEN TRY_CAST(left(replace({x}, 'T', ' '), 26) AS TIMESTAMP) END)")


def conform(x: str, kind: str) -> str:
    return {"text": lambda v: v, "int": as_int, "double": as_double,
            "strict_time": strict_time, "lenient_time": lenient_time}[kind](x)


def money(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,2))"


def desc_nulls_last(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)
