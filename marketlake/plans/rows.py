"""Setting bad rows of the raw tables aside, with the columns that made them bad."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import GEOLOCATION, TABLES, TableContract
from marketlake.functions import conform_sql as csql
from marketlake.functions.conform import conform, rejected
from marketlake.plans.concurrency import run_all
from marketlake.plans.layout import Layout
from marketlake.sources import lake
from marketlake.sources.tables import read_raw

CHECKED = tuple(c for c in (*TABLES, GEOLOCATION) if c.typed_fields)
#: The raw columns that name a row in the report.
RECORD_KEYS = {"order_reviews": ("review_id", "order_id"), "geolocation": ("geolocation_zip_code_prefix",)}


def record_key(contract: TableContract) -> tuple[str, ...]:
    return RECORD_KEYS.get(contract.table, contract.key)


def bad_columns(contract: TableContract) -> Column:
    """Raw names, in table order and joined by commas, of the columns that make a row bad.

    A value is bad if it is not null but does not conform to its type; where bronze
    requires a column, null is bad too.  Empty text: the row is clean.
    """
    def bad(field) -> Column:
        return conform(field.source, field.kind).isNull() if field.name in contract.required \
            else rejected(field.source, field.kind)
    return F.array_join(F.array_compact(F.array(
        *(F.when(bad(f), F.lit(f.source)) for f in contract.typed_fields))), ",")


def split_rows(raw: DataFrame, contract: TableContract, root: str) -> str:
    """Write all rows below a new folder, apart by ``verdict`` (clean or quarantined) and date.

    Raw values stay as they are; ``bad_columns`` is added.  One pass over the table serves both.
    """
    path = lake.new_version(root, contract.table)
    flagged = raw.select(*contract.source_columns, "ingestion_date", bad_columns(contract).alias("bad_columns"))
    flagged.withColumn("verdict", F.when(F.col("bad_columns") == "", "clean").otherwise("quarantined")).write.partitionBy(
        "verdict", "ingestion_date").parquet(path)
    return path


def checked_rows(spark: SparkSession, root: str, contract: TableContract, verdict: str) -> DataFrame:
    """The published ``clean`` or ``quarantined`` rows of a table; no other folder is read."""
    schema = contract.raw_schema().add("bad_columns", "string").add("verdict", "string")
    return lake.read_current(spark, root, contract.table, schema).filter(F.col("verdict") == verdict).drop("verdict")


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which records of each raw table were set aside, why, and how many rows they have."""
    root = f"{Layout.for_source(spark, source_dir).lake}/checked"

    def split(contract: TableContract):
        return lambda: split_rows(read_raw(spark, source_dir, contract), contract, root)
    lake.publish(spark, root, dict(zip((c.table for c in CHECKED), run_all(map(split, CHECKED)))))

    def report(contract: TableContract) -> DataFrame:
        parts = [F.coalesce(c, F.lit("")) for c in record_key(contract)]
        return checked_rows(spark, root, contract, "quarantined").groupBy(
            F.lit(contract.table).alias("table_name"), "ingestion_date",
            F.concat_ws("|", *parts).alias("record_key"), "bad_columns").agg(F.count("*").alias("n_rows"))
    return reduce(DataFrame.unionByName, map(report, CHECKED))


# ------------------------------------------------ reference SQL (DuckDB)

def _report_sql(contract: TableContract) -> str:
    def bad(f) -> str:
        typed = f"{csql.conform(f.source, f.kind)} IS NULL"
        return typed if f.name in contract.required else f"{f.source} IS NOT NULL AND {typed}"
    columns = ", ".join(f"CASE WHEN {bad(f)} THEN '{f.source}' END" for f in contract.typed_fields)
    key = " || '|' || ".join(f"coalesce({c}, '')" for c in record_key(contract))
    return (f"SELECT '{contract.table}' AS table_name, ingestion_date, {key} AS record_key, "
            f"concat_ws(',', {columns}) AS bad_columns, count(*) AS n_rows FROM {contract.raw} "
            "GROUP BY ALL HAVING bad_columns <> ''")


QUARANTINE_BAD_ROWS_SQL = " UNION ALL ".join(map(_report_sql, CHECKED))
