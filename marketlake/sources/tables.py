"""Reading the delivered tables from a source folder.

A source folder holds one Parquet table per name (``<dir>/<name>.parquet``):
the raw deliveries (all text, plus ``ingestion_date``), ``state_regions`` and
the ``lake_files`` listing.  Each raw table carries every delivery; filters on
``ingestion_date`` are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import TABLES, TableContract


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, contract: TableContract,
             date: dt.date | None = None) -> DataFrame:
    """Raw rows of one table, all deliveries or only ``date``'s."""
    df = read_table(spark, source_dir, contract.raw)
    if date is not None:
        df = df.where(F.col("ingestion_date") == F.lit(date))
    return df


def read_all_raw(spark: SparkSession, source_dir: str,
                 date: dt.date | None = None) -> dict[str, DataFrame]:
    """Raw table name -> rows, for the eight data tables."""
    return {c.raw: read_raw(spark, source_dir, c, date) for c in TABLES}
