"""Reports of bronze and staging loads, kept so that they outlive the run.

Each load adds one small JSON file once its rows are safely written, so a failed
load leaves none.  Of several reports of one load the newest counts.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources import fs

_STORED = ("saved_at long, stage string, table_name string, ingestion_date date, rows_read long, rows_written long, "
           "year_nulls long, month_nulls long, min_purchase_ts string, max_purchase_ts string")


def save_report(spark: SparkSession, root: str, stage: str, table: str, date: dt.date,
                rows_read: int, rows_written: int, **more) -> None:
    """Keep one load's report; ``more`` holds the year, month and purchase columns of staged orders."""
    report = {"saved_at": time.time_ns(), "stage": stage, "table_name": table, "ingestion_date": date.isoformat(),
              "rows_read": rows_read, "rows_written": rows_written, **more}
    fs.mkdirs(spark, root)
    fs.write_text(spark, f"{root}/{report_name(stage, table, date)}-{uuid.uuid4().hex[:8]}.json", json.dumps(report))


def report_name(stage: str, table: str, date: dt.date) -> str:
    """What the names of a load's reports start with."""
    return f"{stage}-{table}-{date.isoformat()}"


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The newest report of every load: one row per stage, table and delivery date."""
    fs.mkdirs(spark, root)
    stored = spark.read.schema(_STORED).json(root)
    newest = stored.groupBy("stage", "table_name", "ingestion_date").agg(F.max(F.struct(*stored.columns)).alias("r"))
    return newest.select(
        "stage", "table_name", "ingestion_date", "r.rows_read", "r.rows_written",
        (F.col("r.rows_read") - F.col("r.rows_written")).alias("rows_dropped"), "r.year_nulls", "r.month_nulls",
        *(F.col(f"r.{c}").cast("timestamp_ntz").alias(c) for c in ("min_purchase_ts", "max_purchase_ts")))
