"""Which delivery a load uses: the caller's date, else the latest complete one.

A delivery is complete at date D when every one of the eight data tables has
rows at D.  Partial deliveries (restatements of a few tables) are never chosen
by default, even when later.  Presence is one small aggregate over the
``ingestion_date`` column of each table (column-pruned, so only that column
is read); the answer is kept per set of input files, so the jobs of one run
share it.  At most one row per delivery date reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import urllib.parse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import TABLES
from marketlake.sources import fs


def presence(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, ingestion_date) for every table and date that has rows."""
    parts = [raw[c.raw].select(F.lit(c.table).alias("table_name"), "ingestion_date").distinct()
             for c in TABLES if c.raw in raw]
    return reduce(DataFrame.unionByName, parts)


def tables_per_date(raw: dict[str, DataFrame]) -> DataFrame:
    """(ingestion_date, n_tables): how many of the eight tables have rows at each date."""
    return (presence(raw).groupBy("ingestion_date")
            .agg(F.count_distinct("table_name").cast("int").alias("n_tables")))


# (input fingerprint) -> {date: set of tables with rows}.  The fingerprint is
# each table's plan hash and a digest of the names, sizes and modification
# times of the files it reads, so that a file replaced in place counts as new.
_PRESENCE_CACHE: dict[tuple, dict[dt.date, frozenset[str]]] = {}
_CACHE_LOCK = threading.Lock()


def fingerprint(raw: dict[str, DataFrame]) -> tuple | None:
    parts, folders = [], set()
    for name in sorted(raw):
        files = raw[name].inputFiles()
        if not files:
            return None
        folders.update(f.rpartition("/")[0] for f in files)
        digest = hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()
        parts.append((name, raw[name].semanticHash(), digest))
    spark = next(iter(raw.values())).sparkSession
    return (*parts, *(fs.stamp(spark, urllib.parse.unquote(f)) for f in sorted(folders)))


def presence_map(raw: dict[str, DataFrame]) -> dict[dt.date, frozenset[str]]:
    """Date -> tables with rows at it; one aggregate per distinct input, then memoized."""
    key = fingerprint(raw)
    with _CACHE_LOCK:
        if key is not None and key in _PRESENCE_CACHE:
            return _PRESENCE_CACHE[key]
    rows = (presence(raw).groupBy("ingestion_date")
            .agg(F.collect_set("table_name").alias("tables")).collect())
    result = {r["ingestion_date"]: frozenset(r["tables"]) for r in rows if r["ingestion_date"]}
    if key is not None:
        with _CACHE_LOCK:
            _PRESENCE_CACHE[key] = result
    return result


def tables_at(raw: dict[str, DataFrame], date: dt.date) -> frozenset[str]:
    """Names of the tables with rows at ``date``."""
    return presence_map(raw).get(date, frozenset())


def parse_date(value: dt.date | str | None) -> dt.date | None:
    """Validate a caller's date: a date, an ISO ``yyyy-MM-dd`` text, or None."""
    if value is None or isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"not an ISO date: {value!r}") from exc


def resolve(raw: dict[str, DataFrame], requested: dt.date | str | None = None) -> tuple[dt.date, int]:
    """(resolved date, number of tables with rows at it); fails when none qualifies."""
    wanted = parse_date(requested)
    present = presence_map(raw)
    if wanted is not None:
        return wanted, len(present.get(wanted, ()))
    complete = [d for d, tables in present.items() if len(tables) == len(TABLES)]
    if not complete:
        raise LookupError("no complete delivery: no date has rows in all eight tables")
    return max(complete), len(TABLES)


def resolution_report(spark: SparkSession, raw: dict[str, DataFrame],
                      requested: dt.date | str | None = None) -> DataFrame:
    """One row: the requested date, the resolved one, its table count and completeness."""
    wanted = parse_date(requested)
    resolved, n_tables = resolve(raw, wanted)
    schema = T.StructType([
        T.StructField("requested", T.DateType()), T.StructField("resolved_date", T.DateType()),
        T.StructField("n_tables", T.IntegerType()), T.StructField("is_complete", T.BooleanType())])
    return spark.createDataFrame([(wanted, resolved, n_tables, n_tables == len(TABLES))], schema)
