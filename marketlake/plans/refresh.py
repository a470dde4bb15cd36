"""Keep the facts up to date with each delivery, without building them anew."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import BY_NAME, ORDERS
from marketlake.functions.conform_sql import as_int
from marketlake.operators import changes, current
from marketlake.operators.marts_sql import FACT_ORDER_ITEMS, FACT_ORDERS
from marketlake.plans.changes import CURRENT_ORDERS, ORDERS_INCREMENTAL_UPSERT_SQL, deliveries_to_apply
from marketlake.plans.concurrency import run_all
from marketlake.plans.layout import Layout
from marketlake.sources import lake
from marketlake.sources.buckets import BucketedArea, delivery_digests
from marketlake.sources.tables import read_table

ITEMS, FACTS = "fact_order_items", "fact_orders"


def _all_digests(raw: dict[str, DataFrame]) -> dict[str, str]:
    """ISO date -> digest of what all tables hold of that delivery."""
    tables = list(raw)
    found = run_all([lambda t=t: delivery_digests(raw[t]) for t in tables])
    dates = sorted(set().union(*found))
    return {d: " ".join(f"{t}={digests.get(d, 0)}" for t, digests in zip(tables, found)) for d in dates}


def _apply(area: BucketedArea, delivered: dict[str, DataFrame], ids: dict[str, DataFrame]) -> str:
    """Merge delivered rows and recompute the facts of the orders they name.

    ``ids`` holds the order ids that each table names; an id may come several times.
    Returns the folder that says by how much the monthly figures changed.
    """
    spark = area.spark
    # Written as delivered: the joins below shuffle the ids anyway, and drop repeats before they do.
    named = [rows.select("order_id", F.lit(table).alias("table")) for table, rows in ids.items()]
    path = lake.write_version(reduce(DataFrame.unionByName, named).withColumn("bucket", area.bucket()), area.root, "changed")
    changed = spark.read.schema("order_id string, table string, bucket int").parquet(path)
    touched: dict[str, list[int]] = {}
    for row in changed.select("table", "bucket").distinct().collect():  # at most one row per table and bucket
        touched.setdefault(row["table"], []).append(row["bucket"])

    def merge(table: str) -> None:
        old, new = area.read(table, touched[table]), delivered[table]
        if table == CURRENT_ORDERS:
            merged = changes.merge_orders(old, new)
        else:
            # Shuffled by order once, which serves the choice of the newest rows and the buckets.
            merged = current.NEWEST[table]((new if old is None else old.unionByName(new)).repartition("order_id"))
        area.replace(table, merged, touched[table])
    run_all([lambda t=t: merge(t) for t in touched])

    buckets = sorted(set().union(*touched.values()))
    orders = changed.select("order_id").distinct()

    def named_rows(table: str) -> DataFrame:
        rows = area.read(table, buckets)
        return (delivered[table].limit(0) if rows is None else rows).join(orders, "order_id", "left_semi")
    new = dict(zip((ITEMS, FACTS), current.facts(*map(named_rows, (CURRENT_ORDERS, *current.NEWEST)))))

    before = area.read(FACTS, buckets)

    def refresh(table: str) -> None:
        old = area.read(table, buckets)
        area.replace(table, new[table] if old is None else old.join(orders, "order_id", "left_anti").unionByName(new[table]), buckets)
    run_all([lambda t=t: refresh(t) for t in new])
    # Orders that the delivery does not name count equally before and after, so they need no join to leave them out.
    return lake.write_version(current.monthly_changes(before, area.read(FACTS, buckets)), area.root, "monthly_changes")


def refresh_facts(spark: SparkSession, raw: dict[str, DataFrame], state_root: str, buckets: int | None = None) -> BucketedArea:
    """Apply every delivery not applied yet, in date order, to ``fact_orders`` and ``fact_order_items``.

    ``raw`` holds the raw orders, items, payments and reviews by table name; a
    delivery may lack any of them.  Only the facts of orders that a delivery names are
    computed, and only the buckets that these fall into are written.  The facts, the rows
    behind them and the list of applied deliveries are published together after each delivery,
    so a stop loses no more than the delivery at work, and both facts stay readable.
    """
    area = BucketedArea(spark, state_root, "order_id", buckets)
    raw = {"orders": raw["orders"].select(*ORDERS.source_columns, "ingestion_date")} | {
        t: raw[t].select(*current.COLUMNS[t]) for t in current.NEWEST}
    digests = _all_digests(raw)
    def apply(rows: Column) -> str:
        delivered = {t: raw[t].where(rows) for t in current.NEWEST}
        orders = raw["orders"].where(rows)
        ids = delivered | {CURRENT_ORDERS: orders}
        delivered[CURRENT_ORDERS] = changes.delivered_orders(changes.reduced_deliveries(orders.repartition("order_id")))
        return _apply(area, delivered, ids)
    for date in deliveries_to_apply(area, digests):
        path = apply(F.col("ingestion_date") == F.lit(date))
        area.meta["monthly_changes"] = area.meta.get("monthly_changes", {}) | {date.isoformat(): path}
    if FACTS not in area.tables:  # no delivery yet: tables without rows
        apply(F.lit(False))
    return area


def _refreshed(spark: SparkSession, source_dir: str) -> BucketedArea:
    raw = {t: read_table(spark, source_dir, BY_NAME[t].raw) for t in ("orders", *current.NEWEST)}
    return refresh_facts(spark, raw, Layout.for_source(spark, source_dir).state("facts"))


def facts_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact after applying every delivery: one row per order ever delivered, newest values."""
    return _refreshed(spark, source_dir).read(FACTS)


def restatements(area: BucketedArea) -> DataFrame:
    """Per delivery and purchase month: the figures that it changed, new and old."""
    paths = area.meta.get("monthly_changes", {})
    schema = T.StructType([T.StructField("ingestion_date", T.DateType()), *current.MONTHLY_CHANGES])
    logs = [area.spark.read.schema(schema[1:]).parquet(path).select(F.lit(dt.date.fromisoformat(date)).alias("ingestion_date"), "*")
            for date, path in paths.items()]
    return current.figures_over_time(reduce(DataFrame.unionByName, logs, area.spark.createDataFrame([], schema)))


def kpi_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which monthly orders, sales and late orders each delivery changed, and from what to what."""
    return restatements(_refreshed(spark, source_dir))


# ------------------------------------------------ reference SQL (DuckDB)

def _newest(table: str, key: str) -> str:
    return (f"s_{table} AS (SELECT * FROM {BY_NAME[table].raw} "
            f"QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY {key}))")


FACTS_INCREMENTAL_REFRESH_SQL = f"""WITH kept AS (SELECT order_id, customer_id, order_status,
  order_purchase_timestamp AS purchase_ts, order_delivered_customer_date AS delivered_ts,
  order_estimated_delivery_date AS estimated_ts, last_ingestion_date FROM ({ORDERS_INCREMENTAL_UPSERT_SQL})),
{_newest("order_items", f"order_id, {as_int('order_item_id')}")},
{_newest("order_payments", "order_id, payment_sequential")},
{_newest("order_reviews", "review_id, order_id")},
{FACT_ORDER_ITEMS},
{FACT_ORDERS}
SELECT f.*, k.last_ingestion_date FROM fact_orders f JOIN kept k ON f.order_id = k.order_id"""
