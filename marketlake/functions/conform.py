"""Column expressions that turn raw delivery text into typed values.

All rules are null-safe and never fail a job: a value that does not conform
becomes NULL.  They are plain Catalyst expressions, so they run inside whole
stage code generation and do not depend on the session's ANSI setting or time
zone.

* int: trim white space; a decimal number (sign, digits, optional fraction or
  exponent) truncated toward zero; NULL outside the 32-bit range or when not a
  number.  ``01234`` -> 1234, ``1.9`` -> 1, ``abc`` -> NULL.
* double: trim; a decimal number with ``.`` as separator (``85,60`` -> NULL);
  one beyond the range of a double is NULL too.
* strict time: exactly ``yyyy-MM-dd HH:mm:ss`` and a real calendar time.
* lenient time: also ``yyyy-MM-dd`` (midnight), a ``T`` separator and a
  fraction of a second (kept to the microsecond).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, as $ would also match before a final line break.
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The one layout a strict time may have.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Layouts a lenient time may have: date only, or date and time with a space or
# T separator, optionally followed by a fraction of a second.
LENIENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
)

TARGET_KINDS = ("text", "int", "double", "strict_time", "lenient_time")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def conform_double(c: Column | str) -> Column:
    t = trim_space(c)
    value = t.try_cast("double")
    # A number too large for a double (1e400) is as unusable as text: NULL.
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def conform_int(c: Column | str) -> Column:
    # Casting a double to int truncates toward zero; try_cast turns overflow into NULL.
    return conform_double(c).try_cast("int")


def _time_of(c: Column, with_time: Column, frac: Column | None) -> Column:
    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    seconds = F.substring(c, 18, 2)
    if frac is not None:
        seconds = F.concat(seconds, frac)
    seconds = seconds.try_cast("decimal(8,6)")
    hour = F.when(with_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(with_time, part(15, 2)).otherwise(F.lit(0))
    sec = F.when(with_time, seconds).otherwise(F.lit(0).cast("decimal(8,6)"))
    # make_timestamp maps second 60 to the next minute; a real time has < 60.
    valid = ~with_time | (F.substring(c, 18, 2).try_cast("int") < 60)
    return F.when(valid, F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, sec))


def strict_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a real calendar time, else NULL (timestamp_ntz)."""
    c = _col(c)
    return F.when(c.rlike(STRICT_TIME_PATTERN), _time_of(c, F.lit(True), None))


def lenient_time(c: Column | str) -> Column:
    """Strict layout, or date only, ``T`` separator, or a fraction of a second."""
    c = _col(c)
    with_time = F.length(c) > 10
    # Up to six fraction digits survive; further digits are cut, not rounded.
    frac = F.coalesce(F.substring(c, 20, 7), F.lit(""))
    return F.when(c.rlike(LENIENT_TIME_PATTERN), _time_of(c, with_time, frac))


CONFORMERS = {
    "int": conform_int,
    "double": conform_double,
    "strict_time": strict_time,
    "lenient_time": lenient_time,
}


def conform(c: Column | str, kind: str) -> Column:
    """Conform one raw text column to ``kind`` (one of TARGET_KINDS)."""
    if kind == "text":
        return _col(c)
    return CONFORMERS[kind](c)


def rejected(c: Column | str, kind: str) -> Column:
    """True where a non-null raw value does not conform to ``kind``."""
    c = _col(c)
    return c.isNotNull() & conform(c, kind).isNull()


def normalize_city(c: Column | str) -> Column:
    """City names compare trimmed and lower-cased; accents are kept."""
    return F.lower(trim_space(c))


def normalize_status(c: Column | str) -> Column:
    return F.lower(trim_space(c))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")
