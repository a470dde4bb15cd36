"""Ingestion jobs: raw deliveries -> bronze -> staging, with their reports.

Each job takes a session and the folder holding the delivered tables, works in
the stable work folder of that source (``Layout.for_source``) and returns a
DataFrame.  Bronze runs once per (table, delivery date); a date whose folder
already carries Spark's ``_SUCCESS`` marker is finished and is skipped when
resuming, a folder without it is rewritten whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import (BY_NAME, CATEGORY_TRANSLATION, CUSTOMERS, GEOLOCATION, ORDER_ITEMS,
                                  ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, PRODUCTS, SELLERS,
                                  TABLES, TableContract)
from marketlake.operators import bronze as bronze_ops
from marketlake.operators import staging as staging_ops
from marketlake.operators.reports import read_reports, report_name, save_report
from marketlake.plans import delivery
from marketlake.plans.concurrency import run_all
from marketlake.plans.layout import Layout
from marketlake.sources import fs, lake
from marketlake.sources.csv import read_delivery_csv
from marketlake.sources.tables import read_all_raw, read_raw
from marketlake.functions import conform_sql as csql
from marketlake.operators.marts_sql import star_query


def delivery_dates(raw: DataFrame) -> list[dt.date]:
    """Distinct delivery dates of a raw table (one small aggregate)."""
    return sorted(r[0] for r in raw.select("ingestion_date").distinct().collect() if r[0] is not None)


def run_bronze(spark: SparkSession, source_dir: str, contract: TableContract, layout: Layout,
               dates: list[dt.date] | None = None, resume: bool = True) -> list[bronze_ops.BronzeResult]:
    """Bronze for each delivery date of one table; finished dates are skipped when resuming."""
    raw = read_raw(spark, source_dir, contract)
    root = f"{layout.bronze}/{contract.bronze}"
    todo = [d for d in (dates if dates is not None else delivery_dates(raw))
            if not (resume and lake.snapshot_done(spark, root, d))]

    def write(date: dt.date):
        def run():
            day = raw.where(F.col("ingestion_date") == F.lit(date))
            done = bronze_ops.write_bronze(day, contract, date, layout.bronze)
            save_report(spark, layout.reports, "bronze", contract.table, date, done.rows_read, done.rows_written)
            return done
        return run
    return run_all(write(d) for d in todo)


def bronze_from_landed(spark: SparkSession, raw_root: str, bronze_root: str, date: dt.date,
                       tables: tuple[TableContract, ...] = TABLES) -> list[bronze_ops.BronzeResult]:
    """Bronze for one landed delivery, read from its CSV files under ``raw_root``.

    Each file is read as text with its contract's columns selected by name.
    """
    day = f"{raw_root}/ingestion_date={date.isoformat()}"

    def write(contract: TableContract):
        def run():
            text = read_delivery_csv(spark, f"{day}/{contract.file_name}", contract)
            return bronze_ops.write_bronze(text, contract, date, bronze_root)
        return run
    return run_all(write(c) for c in tables)


def _bronze_job(spark: SparkSession, source_dir: str, contract: TableContract) -> DataFrame:
    layout = Layout.for_source(spark, source_dir)
    raw = read_raw(spark, source_dir, contract)
    dates = delivery_dates(raw)
    # A finished date of the same input files is left alone: it may be in use.
    run_bronze(spark, source_dir, contract, layout, dates)
    out = bronze_ops.read_bronze(spark, layout.bronze, contract)
    out = out.where(F.col("ingestion_date").isin(dates))
    if contract.date_as_text:
        out = out.withColumn("ingestion_date", F.date_format("ingestion_date", "yyyy-MM-dd"))
    return out


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a parseable purchase time, typed, by purchase year and month."""
    return _bronze_job(spark, source_dir, ORDERS)


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items typed; the shipping limit is a lenient time."""
    return _bronze_job(spark, source_dir, ORDER_ITEMS)


def bronze_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order payments typed (sequence and installments as int, value as double), one folder per delivery."""
    return _bronze_job(spark, source_dir, ORDER_PAYMENTS)


def bronze_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews typed; comment text is kept byte for byte."""
    return _bronze_job(spark, source_dir, ORDER_REVIEWS)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers typed; the zip prefix becomes an int and loses its leading zeros."""
    return _bronze_job(spark, source_dir, CUSTOMERS)


def bronze_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers typed; the zip prefix becomes an int."""
    return _bronze_job(spark, source_dir, SELLERS)


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products typed, with the two misspelled length headers corrected."""
    return _bronze_job(spark, source_dir, PRODUCTS)


def bronze_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category translations carried into Parquet under their bronze table name, text unchanged."""
    return _bronze_job(spark, source_dir, CATEGORY_TRANSLATION)


def bronze_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points of zip prefixes typed: the prefix as int, coordinates as doubles, all rows kept."""
    return _bronze_job(spark, source_dir, GEOLOCATION)


def bronze_counts(spark: SparkSession, layout: Layout, contract: TableContract) -> DataFrame:
    """(table_name, ingestion_date, rows_written) read back from finished bronze folders."""
    df = bronze_ops.read_bronze(spark, layout.bronze, contract)
    return (df.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(contract.table).alias("table_name"), "ingestion_date", "rows_written"))


def bronze_backfill_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze for every (table, date) not yet finished; safe to stop and rerun.

    Finished dates (marker present) are untouched, half-written ones are
    replaced whole, so a restarted run ends with the same data as one clean run.
    """
    layout = Layout.for_source(spark, source_dir)
    raw = read_all_raw(spark, source_dir)
    present = delivery.presence(raw)
    run_all(lambda c=c: run_bronze(spark, source_dir, c, layout, resume=True) for c in TABLES)
    counts = None
    for contract in TABLES:
        part = bronze_counts(spark, layout, contract)
        counts = part if counts is None else counts.unionByName(part)
    return (present.join(counts, ["table_name", "ingestion_date"], "left")
            .select("table_name", "ingestion_date",
                    F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")))


# ------------------------------------------------------------------ staging

def ensure_bronze(spark: SparkSession, source_dir: str, layout: Layout,
                  contract: TableContract, date: dt.date) -> None:
    """Write bronze for ``date`` unless it is finished already or has no raw rows."""
    if contract.table in delivery.tables_at(read_all_raw(spark, source_dir), date):
        run_bronze(spark, source_dir, contract, layout, [date], resume=True)


def stage_tables(spark: SparkSession, source_dir: str, tables: tuple[TableContract, ...],
                 requested: dt.date | str | None = None) -> tuple[dt.date, list[staging_ops.StagedVersion]]:
    """Load ``tables`` from one resolved delivery and publish them together."""
    layout = Layout.for_source(spark, source_dir)
    date, _ = delivery.resolve(read_all_raw(spark, source_dir), requested)
    present = delivery.tables_at(read_all_raw(spark, source_dir), date)

    def load(contract: TableContract):
        def run():
            if contract.table in present:
                run_bronze(spark, source_dir, contract, layout, [date], resume=True)
            return staging_ops.write_staging_version(spark, layout.bronze, layout.staging, contract, date)
        return run
    versions = run_all(load(c) for c in tables)
    lake.publish(spark, layout.staging, {v.table: v.path for v in versions},
                 database=staging_ops.STAGING_DATABASE)
    for v in versions:  # a staging load keeps every bronze row
        save_report(spark, layout.reports, "staging", v.table, date, v.rows_loaded, v.rows_loaded, **v.details)
    return date, versions


def _stage_job(spark: SparkSession, source_dir: str, contract: TableContract,
               requested: dt.date | str | None = None) -> DataFrame:
    stage_tables(spark, source_dir, (contract,), requested)
    return staging_ops.read_staged(spark, Layout.for_source(spark, source_dir).staging, contract)


def stg_orders(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.orders with the bronze orders of the resolved delivery."""
    return _stage_job(spark, source_dir, ORDERS, requested)


def stg_order_items(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.order_items with the bronze items of the resolved delivery."""
    return _stage_job(spark, source_dir, ORDER_ITEMS, requested)


def stg_order_payments(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.order_payments with the bronze payments of the resolved delivery."""
    return _stage_job(spark, source_dir, ORDER_PAYMENTS, requested)


def stg_order_reviews(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.order_reviews with the bronze reviews of the resolved delivery."""
    return _stage_job(spark, source_dir, ORDER_REVIEWS, requested)


def stg_customers(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.customers with the bronze customers of the resolved delivery."""
    return _stage_job(spark, source_dir, CUSTOMERS, requested)


def stg_sellers(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.sellers with the bronze sellers of the resolved delivery."""
    return _stage_job(spark, source_dir, SELLERS, requested)


def stg_products(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.products with the bronze products of the resolved delivery."""
    return _stage_job(spark, source_dir, PRODUCTS, requested)


def stg_category_translation(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Replace stg.category_translation with the bronze translations of the resolved delivery."""
    return _stage_job(spark, source_dir, CATEGORY_TRANSLATION, requested)


def validate_stg_orders(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """Row count, NULL year/month counts and purchase range of the staged orders."""
    date, _ = stage_tables(spark, source_dir, (ORDERS,), requested)
    staged = staging_ops.read_staged(spark, Layout.for_source(spark, source_dir).staging, ORDERS)
    return staging_ops.load_report(staged, date)


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("ingestion_date", T.DateType()),
    T.StructField("rows_loaded", T.LongType())])


def stage_delivery(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """All eight staging tables from one delivery, switched together; one report row each."""
    date, versions = stage_tables(spark, source_dir, TABLES, requested)
    rows = [(v.table, date, v.rows_loaded) for v in versions]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _report_missing(spark: SparkSession, source_dir: str, layout: Layout,
                    loads: list[tuple[TableContract, dt.date]]) -> None:
    """Count bronze again where a run stopped between writing a date and reporting it."""
    names = fs.list_names(spark, layout.reports)

    def count(contract: TableContract, date: dt.date):
        def run():
            save_report(spark, layout.reports, "bronze", contract.table, date,
                        read_raw(spark, source_dir, contract, date).count(),
                        bronze_ops.read_bronze(spark, layout.bronze, contract, date).count())
        return run
    run_all(count(c, d) for c, d in loads
            if not any(n.startswith(report_name("bronze", c.table, d)) for n in names))


def load_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every table's deliveries into bronze and staging; return the report of each load.

    Dates go from old to new, so staging ends with the newest rows of each table.  Bronze dates
    that are finished keep their report.
    """
    layout = Layout.for_source(spark, source_dir)
    present = delivery.presence_map(read_all_raw(spark, source_dir))
    for date in sorted(present):
        stage_tables(spark, source_dir, tuple(c for c in TABLES if c.table in present[date]), date)
    loads = [(c, d) for d in sorted(present) for c in TABLES if c.table in present[d]]
    _report_missing(spark, source_dir, layout, loads)
    wanted = [f"{c.table} {d}" for c, d in loads]
    return read_reports(spark, layout.reports).where(
        F.concat_ws(" ", "table_name", "ingestion_date").isin(wanted))


def resolve_latest_ingestion_date(spark: SparkSession, source_dir: str, requested=None) -> DataFrame:
    """The caller's date if given, else the latest complete delivery."""
    return delivery.resolution_report(spark, read_all_raw(spark, source_dir), requested)


def staged_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The published version of a staging table."""
    return staging_ops.read_staged(spark, Layout.for_source(spark, source_dir).staging, BY_NAME[table])


# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the delivered tables registered as views, what
# the job of the same name returns.  Tests run both and compare.


_PURCHASE = csql.strict_time("order_purchase_timestamp")


def _typed_columns(contract: TableContract) -> str:
    return ", ".join(f"{csql.conform(f.source, f.kind)} AS {f.name}" for f in contract.fields)


def bronze_sql(contract: TableContract) -> str:
    """Every raw row conformed; orders keep rows with a purchase time and gain year and month."""
    if contract is ORDERS:
        return (f"SELECT {_typed_columns(contract)}, CAST(year({_PURCHASE}) AS INTEGER) AS year, "
                f"CAST(month({_PURCHASE}) AS INTEGER) AS month, "
                f"strftime(ingestion_date, '%Y-%m-%d') AS ingestion_date "
                f"FROM {contract.raw} WHERE {_PURCHASE} IS NOT NULL")
    return f"SELECT {_typed_columns(contract)}, ingestion_date FROM {contract.raw}"


def staging_sql(contract: TableContract) -> str:
    """Bronze rows of the latest complete delivery, date stamped (orders: year and month after it)."""
    if contract is ORDERS:
        cols = (f"{_typed_columns(contract)}, ingestion_date, CAST(year({_PURCHASE}) AS INTEGER) AS year, "
                f"CAST(month({_PURCHASE}) AS INTEGER) AS month")
        return star_query(f"SELECT {cols} FROM s_orders WHERE {_PURCHASE} IS NOT NULL")
    return star_query(f"SELECT {_typed_columns(contract)}, ingestion_date FROM s_{contract.table}")


BRONZE_ORDERS_SQL = bronze_sql(ORDERS)
BRONZE_ORDER_ITEMS_SQL = bronze_sql(ORDER_ITEMS)
BRONZE_ORDER_PAYMENTS_SQL = bronze_sql(ORDER_PAYMENTS)
BRONZE_ORDER_REVIEWS_SQL = bronze_sql(ORDER_REVIEWS)
BRONZE_CUSTOMERS_SQL = bronze_sql(CUSTOMERS)
BRONZE_SELLERS_SQL = bronze_sql(SELLERS)
BRONZE_PRODUCTS_SQL = bronze_sql(PRODUCTS)
BRONZE_CATEGORY_TRANSLATION_SQL = bronze_sql(CATEGORY_TRANSLATION)
BRONZE_GEOLOCATION_SQL = bronze_sql(GEOLOCATION)

STG_ORDERS_SQL = staging_sql(ORDERS)
STG_ORDER_ITEMS_SQL = staging_sql(ORDER_ITEMS)
STG_ORDER_PAYMENTS_SQL = staging_sql(ORDER_PAYMENTS)
STG_ORDER_REVIEWS_SQL = staging_sql(ORDER_REVIEWS)
STG_CUSTOMERS_SQL = staging_sql(CUSTOMERS)
STG_SELLERS_SQL = staging_sql(SELLERS)
STG_PRODUCTS_SQL = staging_sql(PRODUCTS)
STG_CATEGORY_TRANSLATION_SQL = staging_sql(CATEGORY_TRANSLATION)


def _rows_written(contract: TableContract, where: str = "") -> str:
    keep = f"{_PURCHASE} IS NOT NULL" if contract is ORDERS else "TRUE"
    return (f"SELECT '{contract.table}' AS table_name, ingestion_date, "
            f"count(*) FILTER (WHERE {keep}) AS rows_written FROM {contract.raw} {where} GROUP BY ingestion_date")


BRONZE_BACKFILL_RESTART_SQL = " UNION ALL ".join(_rows_written(c) for c in TABLES)

VALIDATE_STG_ORDERS_SQL = star_query(f"""SELECT (SELECT d FROM latest) AS ingestion_date, count(*) AS rows_loaded,
  CAST(0 AS BIGINT) AS year_nulls, CAST(0 AS BIGINT) AS month_nulls,
  min({_PURCHASE}) AS min_purchase_ts, max({_PURCHASE}) AS max_purchase_ts
  FROM s_orders WHERE {_PURCHASE} IS NOT NULL""")

STAGE_DELIVERY_SQL = star_query(" UNION ALL ".join(
    f"SELECT '{c.table}' AS table_name, (SELECT d FROM latest) AS ingestion_date, "
    f"count(*) AS rows_loaded FROM s_{c.table}" + (f" WHERE {_PURCHASE} IS NOT NULL" if c is ORDERS else "")
    for c in TABLES))

RESOLVE_LATEST_INGESTION_DATE_SQL = star_query(
    f"SELECT CAST(NULL AS DATE) AS requested, d AS resolved_date, {len(TABLES)} AS n_tables, "
    f"TRUE AS is_complete FROM latest")


def _load_reports(contract: TableContract) -> str:
    kept = f"count(*) FILTER (WHERE {_PURCHASE} IS NOT NULL)" if contract is ORDERS else "count(*)"
    if contract is ORDERS:
        details = f"CAST(0 AS BIGINT), CAST(0 AS BIGINT), min({_PURCHASE}), max({_PURCHASE})"
    else:
        details = "NULL, NULL, NULL, NULL"
    return (f"SELECT 'bronze' AS stage, '{contract.table}' AS table_name, ingestion_date, count(*) AS rows_read, "
            f"{kept} AS rows_written, count(*) - {kept} AS rows_dropped, CAST(NULL AS BIGINT) AS year_nulls, "
            "CAST(NULL AS BIGINT) AS month_nulls, CAST(NULL AS TIMESTAMP) AS min_purchase_ts, "
            f"CAST(NULL AS TIMESTAMP) AS max_purchase_ts FROM {contract.raw} GROUP BY ingestion_date UNION ALL "
            f"SELECT 'staging', '{contract.table}', ingestion_date, {kept}, {kept}, 0, {details} "
            f"FROM {contract.raw} GROUP BY ingestion_date")


LOAD_REPORT_HISTORY_SQL = " UNION ALL ".join(map(_load_reports, TABLES))
