"""Structured Streaming over order deliveries.

Deliveries land as Parquet files of raw order text (plus ``ingestion_date``)
in a folder; the stream reads them with a declared schema.  All files that have
landed since the last run make one micro-batch, so a large delivery costs one merge,
however many files it has.  State is a streaming aggregation keyed by ``order_id`` kept in
Spark's checkpointed state store; each micro-batch emits the orders whose
state changed (update mode) and ``foreachBatch`` merges them into the buckets of
the target table that they fall into.

Exactly once: the checkpoint records which files each batch read; a batch
replayed after a restart carries the same id, and the sink skips ids it has
already published.  Replacing an order's row by its full new state is
idempotent anyway, so a replay can never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import ORDERS
from marketlake.functions.conform import strict_time
from marketlake.operators import changes
from marketlake.sources import lake
from marketlake.sources.buckets import BucketedArea

CURRENT_ORDERS = "orders_current"
FIRST_PURCHASE = "order_first_purchase"


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw order deliveries as a stream, schema declared."""
    return (spark.readStream.schema(ORDERS.raw_schema())
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def _valid(stream: DataFrame) -> DataFrame:
    return stream.where(strict_time("order_purchase_timestamp").isNotNull())


def current_order_state(stream: DataFrame) -> DataFrame:
    """Per order: the reduced row of its newest delivery and its first delivery date."""
    best = F.max(F.struct(*[F.col(c) for c in changes.best_row_struct()])).alias("_best")
    state = _valid(stream).groupBy("order_id").agg(best, F.min("ingestion_date").alias("first_ingestion_date"))
    return state.select(
        "order_id",
        F.col("_best.customer_id").alias("customer_id"),
        F.col("_best.order_status").alias("order_status"),
        *[strict_time(F.col(f"_best.{c}")).alias(c) for c in changes.ORDER_VALUES[3:]],
        "first_ingestion_date",
        F.col("_best.ingestion_date").alias("last_ingestion_date"))


def first_purchase_state(stream: DataFrame) -> DataFrame:
    """Per order: its earliest conformed purchase time over all deliveries."""
    return (_valid(stream).groupBy("order_id")
            .agg(F.min(strict_time("order_purchase_timestamp")).alias("first_purchase_ts")))


def upsert_sink(target_root: str, table: str, key: str = "order_id"):
    """A ``foreachBatch`` function replacing rows by key, in the buckets that the batch touches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        area = BucketedArea(batch.sparkSession, target_root, key)
        if batch_id <= area.meta.get("last_batch_id", -1):
            return
        # Saved first, as the batch is read for its buckets, its keys and its rows.
        path = lake.write_version(batch, target_root, f"{table}_batches")
        rows = batch.sparkSession.read.schema(batch.schema).parquet(path)
        touched = area.buckets_of(rows)
        area.replace(table, changes.replace_by_key(area.read(table, touched), rows, key), touched)
        area.publish(last_batch_id=batch_id)
    return write


def run_until_caught_up(state: DataFrame, target_root: str, table: str, checkpoint: str) -> None:
    query = (state.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert_sink(target_root, table))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingest_orders(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Process every landed delivery and return the current orders table."""
    state = current_order_state(read_deliveries(spark, landing_dir))
    run_until_caught_up(state, f"{work_dir}/target", CURRENT_ORDERS, f"{work_dir}/checkpoint")
    return BucketedArea(spark, f"{work_dir}/target", "order_id").read(CURRENT_ORDERS)


def orders_by_day(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Distinct orders per purchase day, each order on the day of its earliest purchase time."""
    state = first_purchase_state(read_deliveries(spark, landing_dir))
    run_until_caught_up(state, f"{work_dir}/target", FIRST_PURCHASE, f"{work_dir}/checkpoint")
    firsts = BucketedArea(spark, f"{work_dir}/target", "order_id").read(FIRST_PURCHASE)
    return (firsts.groupBy(F.to_date("first_purchase_ts").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("n_orders")))
