"""Building small raw tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marketlake.contracts import TableContract


def raw_frame(spark: SparkSession, contract: TableContract, rows: list[dict], date: dt.date | None):
    """Raw text rows of ``contract``; missing columns are NULL."""
    cols = contract.source_columns
    data = [tuple(r.get(c) for c in cols) + (r.get("ingestion_date", date),) for r in rows]
    return spark.createDataFrame(data, contract.raw_schema())
