"""Schema-drift audit of bronze files and the quarantine of drifted ones.

The audit compares each file's footer schema, written as ``name:type`` entries
joined by commas, with the schema bronze writes.  Footers are read on the
executors (one PyArrow footer read per file, no data pages), so one
distributed pass audits any number of files, and a file that cannot be read
is marked ``failed`` instead of stopping the rest.

Quarantine first saves the audit with every planned destination, then moves
the drifted files on the executors.  A move never replaces an existing file;
a task that is retried after its move finds the source gone and the
destination present, which counts as moved.  Unreadable files stay in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import ORDERS, TableContract
from marketlake.functions.paths import ingestion_date, relative_path
from marketlake.operators.inventory import arrow_fs
from marketlake.session import ship_package

GOOD, BAD, FAILED = "good", "bad", "failed"


def schema_text(schema: T.StructType) -> str:
    """``name:type`` entries of a schema, comma-joined (timestamps without zone say timestamp)."""
    def name(t: T.DataType) -> str:
        return "timestamp" if isinstance(t, (T.TimestampType, T.TimestampNTZType)) else t.simpleString()
    return ",".join(f"{f.name}:{name(f.dataType)}" for f in schema.fields)


def expected_file_schema(contract: TableContract = ORDERS) -> str:
    """The schema of a bronze file of ``contract`` (partition values live in the path)."""
    return schema_text(contract.file_schema())


def _arrow_type_name(t) -> str:
    import pyarrow as pa
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_timestamp(t):
        return "timestamp"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return {pa.int8(): "tinyint", pa.int16(): "smallint", pa.int32(): "int", pa.int64(): "bigint",
            pa.float32(): "float", pa.float64(): "double", pa.bool_(): "boolean",
            pa.date32(): "date", pa.binary(): "binary"}.get(t, str(t))


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    for batch in batches:
        texts = []
        for path in batch["path"]:
            try:
                filesystem, inner = arrow_fs(path)
                with filesystem.open_input_file(inner) as handle:
                    schema = pq.read_schema(handle)
                texts.append(",".join(f"{f.name}:{_arrow_type_name(f.type)}" for f in schema))
            except Exception:  # unreadable, truncated or zero-byte: the audit marks it failed
                texts.append(None)
        yield batch.assign(schema_text=texts)


def read_footers(files: DataFrame) -> DataFrame:
    """Add ``schema_text`` (NULL when unreadable) to a listing, reading footers on executors."""
    schema = T.StructType(files.schema.fields + [T.StructField("schema_text", T.StringType())])
    ship_package(files.sparkSession)
    # Spread files over the shuffle partitions so footer reads run in parallel
    # however the listing was partitioned.
    return files.repartition("path").mapInPandas(_footers, schema)


def classify(files: DataFrame, expected: str | int | None = None) -> DataFrame:
    """(path, ingestion_date, n_columns, status) for files carrying ``schema_text``.

    ``expected`` is the schema text a good file has (names, types and order),
    or a bare column count.  A NULL schema text means the file was unreadable.
    """
    expected = expected_file_schema() if expected is None else expected
    text = F.col("schema_text")
    n_columns = F.when(text.isNotNull(), F.size(F.split(text, ","))).cast("int")
    good = (n_columns == expected) if isinstance(expected, int) else (text == F.lit(expected))
    status = F.when(text.isNull(), FAILED).when(good, GOOD).otherwise(BAD)
    return files.select("path", ingestion_date(F.col("path")).alias("ingestion_date"),
                        n_columns.alias("n_columns"), status.alias("status"))


def summarize(audit: DataFrame) -> DataFrame:
    """Per date: good, bad (all of which quarantine moves) and failed files, each once."""
    s = F.col("status")
    return audit.groupBy("ingestion_date").agg(
        F.count_if(s == GOOD).alias("n_good"), F.count_if(s == BAD).alias("n_bad_moved"),
        F.count_if(s == FAILED).alias("n_failed"))


def plan_quarantine(audit: DataFrame, table_root: str, quarantine_root: str) -> DataFrame:
    """Add ``dest_path``: the quarantine folder plus the path below the date folder."""
    root = table_root.rstrip("/") + "/"
    below = relative_path(F.col("path"))
    dest = F.concat(F.lit(quarantine_root.rstrip("/") + "/ingestion_date="),
                    F.date_format("ingestion_date", "yyyy-MM-dd"), F.lit("/"), below)
    inside = F.col("path").startswith(root)
    return audit.withColumn("dest_path", F.when((F.col("status") == BAD) & inside, dest))


def _moves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs
    for batch in batches:
        moved = []
        for src, dst in zip(batch["path"], batch["dest_path"]):
            if dst is None or pd.isna(dst):
                moved.append(False)
                continue
            filesystem, s = arrow_fs(src)
            _, d = arrow_fs(dst)
            src_there = filesystem.get_file_info(s).type != pafs.FileType.NotFound
            dst_there = filesystem.get_file_info(d).type != pafs.FileType.NotFound
            if src_there and not dst_there:
                filesystem.create_dir(d.rsplit("/", 1)[0], recursive=True)
                filesystem.move(s, d)
                moved.append(True)
            else:
                # Already moved by an earlier attempt, or the destination is taken.
                moved.append(not src_there and dst_there)
        yield batch.assign(moved=moved)


def apply_quarantine(plan: DataFrame) -> DataFrame:
    """Move every planned file on the executors; ``moved`` reports where each now is."""
    schema = T.StructType(plan.schema.fields + [T.StructField("moved", T.BooleanType())])
    ship_package(plan.sparkSession)
    return plan.mapInPandas(_moves, schema)
