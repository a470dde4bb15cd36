"""Jobs that follow orders across deliveries: change capture and incremental merge."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import ORDERS
from marketlake.operators import changes
from marketlake.plans.layout import Layout
from marketlake.sources.buckets import BucketedArea, delivery_digests
from marketlake.sources.tables import read_table
from marketlake.functions.conform_sql import strict_time
from marketlake.operators.marts_sql import reduced_orders

CURRENT_ORDERS = "orders_current"

CURRENT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in changes.ORDER_VALUES[:3]]
    + [T.StructField(c, T.TimestampNTZType()) for c in changes.ORDER_VALUES[3:]]
    + [T.StructField("first_ingestion_date", T.DateType()),
       T.StructField("last_ingestion_date", T.DateType())])


def orders_change_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: new, changed and unchanged orders, with old and new status."""
    return changes.change_capture(read_table(spark, source_dir, ORDERS.raw))


def deliveries_to_apply(area: BucketedArea, digests: dict[str, str]) -> Iterator[dt.date]:
    """The deliveries to merge next, in date order; each is published when the caller asks for the next.

    Deliveries already merged are skipped while their rows are the same.  If one of
    them has changed or is gone, the area starts from nothing and is only
    published after the last delivery, so that readers never see less than a whole state.
    """
    applied = dict(area.meta.get("deliveries", {}))
    afresh = any(digests.get(date) != digest for date, digest in applied.items())
    if afresh:
        area.forget()
        applied = {}
    for date in sorted(set(digests) - set(applied)):
        yield dt.date.fromisoformat(date)
        applied[date] = digests[date]
        if not afresh:
            area.publish(deliveries=dict(applied))
    if afresh:
        area.publish(deliveries=applied)


def merge_order_deliveries(spark: SparkSession, raw_orders: DataFrame, state_root: str,
                           buckets: int | None = None) -> DataFrame:
    """Merge every delivery not merged yet into the current-orders table, in date order.

    A merge rewrites only the buckets that its orders fall into.  It is published
    together with the digests of the merged deliveries, so a stop between
    deliveries resumes after the last one published, and readers always see a whole table.
    """
    area = BucketedArea(spark, state_root, "order_id", buckets)
    digests = delivery_digests(raw_orders.select(*ORDERS.source_columns, "ingestion_date"))
    reduced = changes.reduced_deliveries(raw_orders)
    for date in deliveries_to_apply(area, digests):
        delta = changes.delivered_orders(reduced.where(F.col("ingestion_date") == F.lit(date)))
        touched = area.buckets_of(delta)
        area.replace(CURRENT_ORDERS, changes.merge_orders(area.read(CURRENT_ORDERS, touched), delta), touched)
    current = area.read(CURRENT_ORDERS)
    return spark.createDataFrame([], CURRENT_SCHEMA) if current is None else current


def orders_incremental_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current orders table after merging every delivery, newest delivery winning."""
    layout = Layout.for_source(spark, source_dir)
    return merge_order_deliveries(spark, read_table(spark, source_dir, ORDERS.raw), layout.state("current_orders"))


# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over ``raw_orders`` registered as a view, what the job
# of the same name returns.  Tests run both and compare.


_TIMES = changes.ORDER_VALUES[3:]
REDUCED_DELIVERIES_SQL = (
    "SELECT ingestion_date, order_id, customer_id, order_status, "
    + ", ".join(f"{strict_time(c)} AS {c}" for c in _TIMES)
    + f" FROM {reduced_orders(ORDERS.raw, ['ingestion_date', 'order_id'])}")

_DIFFERS = " OR ".join(f"{c} IS DISTINCT FROM _p_{c}" for c in changes.ORDER_VALUES)
_LAGS = ", ".join(f"lag({c}) OVER w AS _p_{c}" for c in changes.ORDER_VALUES)

ORDERS_CHANGE_CAPTURE_SQL = f"""SELECT ingestion_date, order_id,
  CASE WHEN _n = 1 THEN 'insert' WHEN {_DIFFERS} THEN 'update' ELSE 'same' END AS change_type,
  _p_order_status AS old_status, order_status AS new_status
  FROM (SELECT *, {_LAGS}, row_number() OVER w AS _n FROM ({REDUCED_DELIVERIES_SQL})
        WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_date))"""

ORDERS_INCREMENTAL_UPSERT_SQL = f"""SELECT {", ".join(changes.ORDER_VALUES)},
  min(ingestion_date) OVER (PARTITION BY order_id) AS first_ingestion_date, ingestion_date AS last_ingestion_date
  FROM ({REDUCED_DELIVERIES_SQL})
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1"""
