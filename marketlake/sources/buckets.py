"""Tables that are merged by key, kept in hash buckets.

All tables of an area share one key column and its buckets.  A manifest names, for
each table and bucket, the folder that holds its rows now.  A merge reads and
writes only the buckets that its keys fall into, so the files of all others stay
where they are.  One atomic manifest switches all tables of a merge together: readers
see the state before it or after it, and a merge that stops leaves nothing behind
that is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources import fs, lake

_BUCKET = "bucket"


class BucketedArea:
    """The current tables of ``root``, and the changes to them that are not published yet.

    ``buckets`` only counts when the area is new; by default it is the session's number
    of shuffle partitions.  One process at a time may write to an area.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None):
        self.spark, self.root, self.key = spark, root, key
        manifest = lake.current_manifest(spark, root)
        self.tables: dict[str, dict] = manifest["tables"]
        self.meta: dict = manifest["meta"]
        self.meta.setdefault("buckets", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        if not self.tables:  # areas published without this entry keep the buckets that their files are in
            self.meta["hash"] = "hash"

    def forget(self) -> None:
        """Start from nothing; what is published stays readable until the next ``publish``."""
        self.tables, self.meta = {}, {"buckets": self.meta["buckets"], "hash": "hash"}

    def bucket(self) -> Column:
        # Spark deals rows out by the same hash, so rows shuffled by key are in their buckets already.
        hashed = F.hash(self.key) if self.meta.get("hash") == "hash" else F.xxhash64(self.key)
        return F.pmod(hashed, F.lit(self.meta["buckets"])).cast("int")

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """Bring the rows of each bucket together; costs no shuffle if they were last shuffled by key alone."""
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        aligned = self.meta.get("hash") == "hash" and partitions == self.meta["buckets"]
        return rows.repartition(F.col(self.key) if aligned else self.bucket())

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """Rows of a table, unpublished changes included; None if it was never written."""
        if table not in self.tables:
            return None
        schema = T.StructType.fromJson(self.tables[table]["schema"])
        folders = self.tables[table]["folders"]
        wanted = folders if buckets is None else [str(b) for b in buckets if str(b) in folders]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(folders[b] for b in wanted))

    def replace(self, table: str, rows: DataFrame, buckets: Iterable[int]) -> None:
        """Write ``rows`` as the whole new content of ``buckets``; the others keep their files."""
        path = lake.new_version(self.root, table)
        self.by_bucket(rows).withColumn(_BUCKET, self.bucket()).write.partitionBy(_BUCKET).parquet(path)
        written = {name.partition("=")[2]: f"{path}/{name}" for name in fs.list_names(self.spark, path, dirs_only=True)
                   if name.startswith(f"{_BUCKET}=")}
        changed = {str(b) for b in buckets}
        if not changed >= set(written):
            raise ValueError(f"rows of {table} fall outside the buckets to replace")
        kept = {b: folder for b, folder in self.tables.get(table, {}).get("folders", {}).items() if b not in changed}
        self.tables[table] = {"schema": rows.schema.jsonValue(), "folders": kept | written}

    def publish(self, **meta) -> None:
        """Make all changes visible at once, together with small facts about them."""
        self.meta.update(meta)
        lake.write_manifest(self.spark, self.root, self.tables, self.meta)


def delivery_digests(rows: DataFrame, date_column: str = "ingestion_date") -> dict[str, str]:
    """ISO date -> digest of all rows delivered on it, whatever their order.

    One pass with map-side sums; one row per date reaches the driver.
    """
    marked = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns if c != date_column]
    sums = rows.groupBy(date_column).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*marked).cast("decimal(38,0)")).alias("sum"))
    return {r[date_column].isoformat(): f"{r['n']}:{r['sum']}" for r in sums.collect() if r[date_column]}
