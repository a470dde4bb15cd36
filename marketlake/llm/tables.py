"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import shared_dir, ship_package

#: White space as the operators understand it: space and U+0009 to U+000D.
SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of every row plus ``row_key``, a hash of both.

    Rows with equal id and text share a key and so get equal results; rows
    that only repeat an id are told apart.
    """
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"),
                       F.xxhash64(docs[id_col], docs[text_col]).alias("row_key"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fold(id_column: Column, folds: int = 5) -> Column:
    """The fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(id_column.cast("string")), F.lit(0)) % folds


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage at a table that outlives lost executors.
    """
    path = f"{shared_dir(df.sparkSession)}/marketlake/text/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package."""
    ship_package(spark)


def slices(batch: pa.RecordBatch, text: int, limit: int = 4 << 20):
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)
