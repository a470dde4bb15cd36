"""Bronze: conform one delivery of a raw table into typed Parquet.

One function serves every table, driven by its contract.  The raw text is read
once: conforming, the drop filter and the row accounting (through
``DataFrame.observe``) all ride on the single write, so a delivery costs one
scan and one write.  Orders are partitioned by purchase year and month below
the date folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import TableContract
from marketlake.functions.conform import conform
from marketlake.sources import lake


@dataclass(frozen=True)
class BronzeResult:
    table: str
    ingestion_date: dt.date
    rows_read: int
    rows_written: int
    path: str

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_written


def conformed(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Contract columns, by name and in order, conformed; plus ``ingestion_date``.

    Extra columns are dropped; a missing one fails the job naming it.
    """
    missing = [c for c in contract.source_columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{contract.table}: raw input lacks columns {missing}")
    cols = [conform(F.col(f.source), f.kind).alias(f.name) for f in contract.fields]
    if "ingestion_date" in raw.columns:
        cols.append(F.col("ingestion_date").cast("date").alias("ingestion_date"))
    return raw.select(*cols)


def keep_condition(contract: TableContract):
    cond = F.lit(True)
    for name in contract.required:
        cond = cond & F.col(name).isNotNull()
    return cond


def bronze_rows(raw: DataFrame, contract: TableContract, date: dt.date) -> DataFrame:
    """The rows bronze writes for one delivery, with the file's columns."""
    df = conformed(raw.drop("ingestion_date"), contract).where(keep_condition(contract))
    return _file_columns(df, contract, date)


def _file_columns(df: DataFrame, contract: TableContract, date: dt.date) -> DataFrame:
    cols = [F.col(c) for c in contract.columns]
    if contract.date_as_text:
        cols.append(F.lit(date.isoformat()).alias("ingestion_date"))
    if contract.partition_by:
        purchase = F.col(contract.required[0])
        cols += [F.year(purchase).alias("year"), F.month(purchase).alias("month")]
    return df.select(*cols)


def write_bronze(raw: DataFrame, contract: TableContract, date: dt.date,
                 bronze_root: str) -> BronzeResult:
    """Conform ``raw`` (rows of one delivery) and replace bronze for ``date``."""
    obs = Observation(f"bronze_{contract.table}_{date.isoformat()}")
    typed = conformed(raw.drop("ingestion_date"), contract)
    keep = keep_condition(contract)
    typed = typed.observe(obs, F.count(F.lit(1)).alias("rows_read"),
                          F.count_if(keep).alias("rows_kept"))
    out = _file_columns(typed.where(keep), contract, date)
    path = lake.write_snapshot(out, f"{bronze_root}/{contract.bronze}", date, contract.partition_by)
    metrics = obs.get
    return BronzeResult(contract.table, date, int(metrics.get("rows_read", 0)),
                        int(metrics.get("rows_kept", 0)), path)


def read_bronze(spark: SparkSession, bronze_root: str, contract: TableContract,
                date: dt.date | None = None) -> DataFrame:
    """Bronze rows with the contract's columns; ``ingestion_date`` as a date.

    Without a date every snapshot is read; with one, only its folder.  A date
    that was never written reads as no rows.
    """
    root = f"{bronze_root}/{contract.bronze}"
    if date is None:
        df = lake.read_snapshots(spark, root, contract.file_schema(), contract.partition_by)
    elif lake.snapshot_done(spark, root, date):
        df = lake.read_snapshot(spark, root, date, contract.file_schema(), contract.partition_by)
        df = df.withColumn("ingestion_date", F.lit(date))
    else:
        schema = contract.staging_schema()
        return spark.createDataFrame([], schema).select(*_bronze_columns(contract))
    return df.select(*_bronze_columns(contract))


def _bronze_columns(contract: TableContract) -> list[str]:
    cols = contract.columns + list(contract.partition_by)
    return cols + ["ingestion_date"]
