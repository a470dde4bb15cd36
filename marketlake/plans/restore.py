"""Bring the rows of quarantined bronze files back into their table.

A drifted file often holds good rows: its columns are in another order, there are more
of them, or times are kept as text.  Every such file is read by itself, fitted to the table's
columns by name and written to the folder that it was taken from, under its name with a
prefix.  The quarantined original stays.  As each file has one place to go to, restoring again, or
after a stop, adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import ORDERS, TableContract
from marketlake.operators import audit, inventory
from marketlake.plans.files import quarantine_bronze_files
from marketlake.session import ship_package
from marketlake.sources import lake

#: A name of its own, as some stores keep a checksum under the old one.
PREFIX = "restored-"
_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ARROW = {"string": pa.string(), "timestamp": pa.timestamp("us"), "int": pa.int32(), "double": pa.float64()}


def _expected(contract: TableContract) -> dict[str, str]:
    return dict(entry.split(":", 1) for entry in audit.expected_file_schema(contract).split(","))


def usable(schema_text: Column, contract: TableContract = ORDERS) -> Column:
    """Whether a file has every column of the table, each with its type or as text."""
    has = lambda name, kind: F.concat(F.lit(","), schema_text, F.lit(",")).rlike(f",{name}:({kind}|string),")
    return F.coalesce(reduce(and_, (has(name, kind) for name, kind in _expected(contract).items())), F.lit(False))


def fitted(rows: pa.Table, expected: dict[str, str]) -> pa.Table:
    """The expected columns by name; text that does not have the form of its type becomes NULL."""
    def column(name: str, kind: str) -> pa.ChunkedArray:
        values = rows.column(name)
        if kind == "timestamp" and not pa.types.is_timestamp(values.type):
            text = pc.if_else(pc.match_substring_regex(values, _TIME), values, None).to_pandas()
            return pa.chunked_array([pa.array(pd.to_datetime(text, format="%Y-%m-%d %H:%M:%S", errors="coerce"), pa.timestamp("us"))])
        return values.cast(_ARROW[kind])
    return pa.table({name: column(name, kind) for name, kind in expected.items()})


def _restore(expected: dict[str, str]):
    def one(source: str, target: str) -> tuple[int, bool]:
        store, inner = inventory.arrow_fs(source)
        _, place = inventory.arrow_fs(target)
        if store.get_file_info(place).is_file:
            return pq.ParquetFile(store.open_input_file(place)).metadata.num_rows, False
        folder, _, name = place.rpartition("/")
        started = f"{folder}/.{name}.{uuid.uuid4().hex}"  # readers pass over hidden files
        store.create_dir(folder, recursive=True)
        n = 0
        with pq.ParquetFile(store.open_input_file(inner)) as file, store.open_output_stream(started) as out:
            schema = fitted(file.schema_arrow.empty_table(), expected).schema
            with pq.ParquetWriter(out, schema) as writer:
                for batch in file.iter_batches():
                    writer.write_table(fitted(pa.Table.from_batches([batch]), expected))
                    n += batch.num_rows
        store.move(started, place)
        return n, True

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [one(source, target) for source, target in zip(batch["path"], batch["target"])]
            yield batch.assign(n_rows=[n for n, _ in done], restored_now=[now for _, now in done])
    return work


def restore_bronze_files(spark: SparkSession, base: str, contract: TableContract = ORDERS, lake_dir: str = "lake") -> DataFrame:
    """Quarantine the drifted files of a bronze table, then restore all usable ones in quarantine.

    Returns the saved report: ``path`` of each restored file, its ``n_rows``, and whether it was
    restored by this run.  Paths are relative to ``base``.
    """
    base = base.rstrip("/")
    quarantine_bronze_files(spark, base, contract.bronze, lake_dir=lake_dir)
    aside, table_root = (f"{base}/{lake_dir}/bronze/{x}" for x in (f"_quarantine/{contract.bronze}", contract.bronze))
    files = audit.read_footers(inventory.list_files(spark, aside, ".parquet")).where(usable(F.col("schema_text"), contract))
    below = F.regexp_replace(F.substring("path", len(aside) + 1, 1 << 30), "([^/]+)$", f"{PREFIX}$1")
    places = files.select("path", F.concat(F.lit(table_root), below).alias("target"))
    ship_package(spark)
    done = places.mapInPandas(_restore(_expected(contract)), "path string, target string, n_rows long, restored_now boolean")
    report = lake.write_version(done, f"{base}/{lake_dir}/_audit", f"{contract.bronze}_restored")
    return spark.read.schema(done.schema).parquet(report).select(
        inventory.relative_to("target", base).alias("path"), "n_rows", "restored_now")


def rows_with_source(spark: SparkSession, base: str, contract: TableContract = ORDERS, lake_dir: str = "lake") -> DataFrame:
    """All rows in good files of a bronze orders table, with the file that first held them; other files are passed over."""
    base = base.rstrip("/")
    files = audit.read_footers(inventory.list_files(spark, f"{base}/{lake_dir}/bronze/{contract.bronze}", ".parquet"))
    good = [r["path"] for r in audit.classify(files, audit.expected_file_schema(contract)).where(F.col("status") == audit.GOOD).select("path").collect()]
    rows = lake.read_files(spark, good) if good else spark.createDataFrame([], contract.file_schema()).withColumn(
        "_metadata", F.struct(F.lit("").alias("file_path")))
    bought = F.col("order_purchase_timestamp")
    held_by = F.regexp_extract(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), f"/({lake_dir}/bronze/.*)$", 1)
    return rows.select(*contract.columns, F.year(bought).alias("year"), F.month(bought).alias("month"), "ingestion_date",
                       F.regexp_replace(held_by, f"/{PREFIX}([^/]+)$", "/$1").alias("source_path"))


def restore_quarantined_orders(spark: SparkSession, base: str) -> DataFrame:
    """The bronze orders table below ``base`` after its quarantined files were restored."""
    restore_bronze_files(spark, base)
    return rows_with_source(spark, base)
