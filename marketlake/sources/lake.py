"""Reading and writing the lake: dated snapshots and published table versions.

Bronze is a set of dated snapshots: ``<table root>/ingestion_date=D/``.  Writing
a date replaces that folder only (static overwrite of the date folder), so other
dates stay untouched and a rerun removes partitions that vanished.  Spark's
commit protocol leaves ``_SUCCESS`` in the folder when the write finished; a
folder without it is half-written.

Staging and analytics tables are versioned: each load writes a fresh version
folder, and a new manifest naming the current folder of every table is
published with one atomic file rename.  Readers follow the newest manifest, so
a failed load never leaves a table empty or half-written, and several tables
can be switched together.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.sources import fs

SUCCESS = "_SUCCESS"
MANIFESTS = "_manifests"


def date_folder(table_root: str, date: dt.date | str) -> str:
    return f"{table_root}/ingestion_date={_iso(date)}"


def _iso(date: dt.date | str) -> str:
    return date.isoformat() if isinstance(date, dt.date) else dt.date.fromisoformat(date).isoformat()


def write_snapshot(df: DataFrame, table_root: str, date: dt.date | str,
                   partition_by: tuple[str, ...] = ()) -> str:
    """Replace one date's folder with ``df``; other dates stay as they are."""
    path = date_folder(table_root, date)
    writer = df
    if partition_by:
        # Rebalance groups rows of a partition value into few files while AQE
        # may still split a month that is much larger than the rest.
        writer = df.hint("rebalance", *partition_by)
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def snapshot_done(spark: SparkSession, table_root: str, date: dt.date | str) -> bool:
    return fs.exists(spark, f"{date_folder(table_root, date)}/{SUCCESS}")


def read_snapshot(spark: SparkSession, table_root: str, date: dt.date | str,
                  file_schema: T.StructType, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Read one date folder with a declared schema (so an empty one reads too)."""
    schema = T.StructType(list(file_schema.fields)
                          + [T.StructField(c, T.IntegerType()) for c in partition_by])
    path = date_folder(table_root, date)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_snapshots(spark: SparkSession, table_root: str, file_schema: T.StructType,
                   partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Read every date of a table; ``ingestion_date`` comes from the folder name.

    A filter on ``ingestion_date`` prunes folders before any file is opened.
    """
    data = [f for f in file_schema.fields if f.name != "ingestion_date"]
    schema = T.StructType(data + [T.StructField("ingestion_date", T.DateType())]
                          + [T.StructField(c, T.IntegerType()) for c in partition_by])
    return spark.read.schema(schema).option("basePath", table_root).parquet(table_root)


def finished_dates(spark: SparkSession, table_root: str) -> list[dt.date]:
    """Dates of a table whose folder carries the success marker, oldest first."""
    dates = []
    for name in fs.list_names(spark, table_root, dirs_only=True):
        if name.startswith("ingestion_date="):
            try:
                date = dt.date.fromisoformat(name.split("=", 1)[1])
            except ValueError:
                continue
            if fs.exists(spark, f"{table_root}/{name}/{SUCCESS}"):
                dates.append(date)
    return sorted(dates)


def latest_snapshot(spark: SparkSession, table_root: str, date: dt.date | str | None = None) -> dt.date:
    """The caller's date if given (validated), else the newest finished date of the table."""
    if date is not None:
        return dt.date.fromisoformat(_iso(date))
    dates = finished_dates(spark, table_root)
    if not dates:
        raise LookupError(f"no finished snapshot under {table_root}")
    return dates[-1]


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of individual Parquet files: physical columns only, no partition values."""
    return spark.read.parquet(*paths)


# ---------------------------------------------------------------- versions

def new_version(area_root: str, table: str) -> str:
    """A fresh folder for the next version of ``table``; nothing reads it yet."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{area_root}/{table}/v={stamp}"


def write_version(df: DataFrame, area_root: str, table: str) -> str:
    path = new_version(area_root, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def current_manifest(spark: SparkSession, area_root: str) -> dict:
    """The newest published manifest: ``tables`` (name -> folder) and ``meta``."""
    names = [n for n in fs.list_names(spark, f"{area_root}/{MANIFESTS}") if n.endswith(".json")]
    if not names:
        return {"tables": {}, "meta": {}}
    manifest = json.loads(fs.read_text(spark, f"{area_root}/{MANIFESTS}/{names[-1]}"))
    manifest.setdefault("meta", {})
    return manifest


def current_versions(spark: SparkSession, area_root: str) -> dict[str, str]:
    """Table name -> folder of its published version (empty before any publish)."""
    return dict(current_manifest(spark, area_root)["tables"])


def publish(spark: SparkSession, area_root: str, locations: dict[str, str],
            database: str | None = None, meta: dict | None = None) -> dict[str, str]:
    """Make ``locations`` the current versions of their tables, all at once.

    Tables not named keep their current version.  ``meta`` (small JSON values,
    such as the deliveries merged so far) is published in the same manifest.
    When ``database`` is given the tables are also registered in the catalog
    as ``database.table``.
    """
    for table, path in locations.items():
        if not fs.exists(spark, f"{path}/{SUCCESS}"):
            raise RuntimeError(f"version of {table} at {path} is not complete")
    previous = current_manifest(spark, area_root)
    tables = dict(previous["tables"])
    tables.update(locations)
    merged_meta = dict(previous["meta"])
    merged_meta.update(meta or {})
    write_manifest(spark, area_root, tables, merged_meta)
    if database:
        for table, path in locations.items():
            register(spark, database, table, path)
    return tables


def write_manifest(spark: SparkSession, area_root: str, tables: dict, meta: dict) -> None:
    """Switch an area to ``tables`` and ``meta`` with one file that appears whole."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    body = json.dumps({"published_at": dt.datetime.now(dt.timezone.utc).isoformat(),
                       "tables": tables, "meta": meta}, sort_keys=True)
    fs.mkdirs(spark, f"{area_root}/{MANIFESTS}")
    fs.write_text(spark, f"{area_root}/{MANIFESTS}/{stamp}.json", body)


def register(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Point catalog table ``database.table`` at ``path`` (an external Parquet table)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    location = fs.qualify(spark, path).replace("'", "\\'")
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def read_current(spark: SparkSession, area_root: str, table: str,
                 schema: T.StructType | None = None) -> DataFrame:
    path = current_versions(spark, area_root).get(table)
    if path is None:
        raise LookupError(f"no published version of {table} under {area_root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
