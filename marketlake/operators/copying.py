"""Copy files byte for byte, large ones in ranges that several tasks write.

Everything is copied to a folder of its own first.  Only when the length of every copy agrees
with its source are the copies moved into place, each by one rename, so readers
never see half a file.  What stood there before is moved aside, not deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.inventory import arrow_fs, list_below
from marketlake.session import ship_package
from marketlake.sources import fs

#: Bytes of a file that one task copies.
RANGE_BYTES = 128 << 20
_BLOCK_BYTES = 4 << 20


def _copy_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for source, target, start, length in zip(batch["path"], batch["target"], batch["start"], batch["length"]):
            store, inner = arrow_fs(source)
            place, path = arrow_fs(target)
            place.create_dir(path.rpartition("/")[0], recursive=True)
            local = place.type_name == "local"
            # A local file is opened without emptying it, since other tasks write their ranges to it.
            out = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o644), "wb") if local else place.open_output_stream(path)
            with store.open_input_file(inner) as data, out:
                data.seek(start)
                if local:
                    out.seek(start)
                left = length
                while left:
                    block = data.read(min(left, _BLOCK_BYTES))
                    if not block:
                        raise OSError(f"{source} became shorter while it was copied")
                    out.write(block)
                    left -= len(block)
        yield batch[["path"]]


def _ranges(files: DataFrame, source: str, staged: str, range_bytes: int | None) -> DataFrame:
    last = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    starts = F.sequence(F.lit(0).cast("long"), last, F.lit(range_bytes).cast("long")) if range_bytes else F.array(F.lit(0).cast("long"))
    length = F.least(F.lit(range_bytes).cast("long"), F.col("size_bytes") - F.col("start")) if range_bytes else F.col("size_bytes")
    return files.select("path", "size_bytes", F.concat(F.lit(staged), F.substring("path", len(source) + 1, 1 << 30)).alias("target"),
                        F.explode(starts).alias("start")).withColumn("length", length)


def copy_into(spark: SparkSession, source: str, target: str, names: list[str] | tuple[str, ...], aside: str,
              range_bytes: int = RANGE_BYTES) -> None:
    """Copy the files or folders ``names`` from the folder ``source`` to ``target``.

    ``aside`` is a folder on the same file system as ``target``.  It takes the unfinished copies, and
    keeps whatever they replace.  Local and mounted folders are written in ranges; other stores
    take a file only as one stream, so there each file is one task's.
    """
    source, target = fs.qualify(spark, source).rstrip("/"), fs.qualify(spark, target).rstrip("/")
    run = f"{fs.qualify(spark, aside).rstrip('/')}/{uuid.uuid4().hex}"
    staged = f"{run}/new"
    ship_package(spark)
    files = list_below(spark, [f"{source}/{name}" for name in names])
    ranges = _ranges(files, source, staged, range_bytes if target.startswith("file:") else None)
    ranges.repartition("path", "start").mapInPandas(_copy_ranges, "path string").write.format("noop").mode("overwrite").save()

    copies = list_below(spark, [f"{staged}/{name}" for name in names]).select(
        F.substring("path", len(staged) + 1, 1 << 30).alias("below"), F.col("size_bytes").alias("copied"))
    wrong = files.withColumn("below", F.substring("path", len(source) + 1, 1 << 30)).join(copies, "below", "left").where(
        ~F.col("size_bytes").eqNullSafe(F.col("copied"))).select("below").take(5)
    if wrong:
        raise OSError(f"copies differ in length from their source: {[r.below for r in wrong]}")
    for name in names:
        if fs.exists(spark, f"{target}/{name}") and not fs.rename(spark, f"{target}/{name}", f"{run}/replaced/{name}"):
            raise OSError(f"could not move aside {target}/{name}")
        if not fs.rename(spark, f"{staged}/{name}", f"{target}/{name}"):
            raise OSError(f"could not publish {target}/{name}")
