"""Compact the repeated runs of a collection into long paths, and check them where they stand.

Windows of text are the edges of a de Bruijn graph: each leads from its first symbols
to its last.  A run (see ``windows``) is a short stretch of such edges.  Where every copy of
a run goes on with the same next run, and that one never follows anything else, the graph
does not branch, and both belong to one path.  A text copied as a whole thus becomes
one path, however many runs it has.

Runs are compared by their hashes.  So each path is finally read at its places in the texts,
and only places that hold the same symbols count as copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import saved

#: A span packs its first window above this many bits, and its number of windows in them.
LENGTH_BITS = 20
#: Longer paths are split, at the same distance from their beginning in every text.
PATH_WINDOWS = 1 << (LENGTH_BITS - 1)


def compact(runs: DataFrame) -> DataFrame:
    """The nonbranching paths of repeated runs, each as its first run and its number of windows.

    ``runs`` has one row per different run: ``content, anchor, n``, its number of ``copies``, the
    ``row_key`` and ``span`` of its first copy, and ``steady``: whether the same run follows every copy.
    If as many copies exist of the next run, none of them follows anything else; the first copies of both
    are then neighbours in one text.  So the runs of a path are found in the text of its first copy.
    """
    in_text = Window.partitionBy("row_key").orderBy("span")
    start = F.shiftright("span", LENGTH_BITS)
    goes_on = (F.lag("steady").over(in_text) & (F.lag("copies").over(in_text) == F.col("copies"))
               & (F.lag("end").over(in_text) == F.col("start")))
    heads = runs.withColumn("start", start).withColumn("end", start + F.col("n")).withColumn(
        "head", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("start")))
    parts = heads.withColumn("head", F.last("head", ignorenulls=True).over(in_text)).withColumn(
        "part", F.floor((F.col("start") - F.col("head")) / PATH_WINDOWS))
    return parts.groupBy("row_key", "head", "part").agg(
        F.min(F.struct("span", "content", "anchor", "n")).alias("first"), F.sum("n").alias("windows")).select(
        "first.content", "first.anchor", "first.n", "windows")


def _read(cut: Callable[[bytes], Callable[[int, int], bytes]], width: int):
    """A digest of what each text holds at the given spans."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, key, spans in zip(batch.column("text").cast(pa.binary()), batch.column("row_key").to_pylist(),
                                        batch.column("wanted").to_pylist()):
                stretch = cut(text.as_py() or b"")
                found = []
                for span in spans:
                    start, n = span >> LENGTH_BITS, span & ((1 << LENGTH_BITS) - 1)
                    found.append(xxhash.xxh3_128_digest(stretch(start, start + n + width - 1)))
                yield pa.RecordBatch.from_pydict({
                    "row_key": pa.array([key] * len(spans), pa.int64()), "span": pa.array(spans, pa.int64()),
                    "digest": pa.array(found, pa.binary())})
    return work


def confirmed(texts: DataFrame, places: DataFrame, cut: Callable[[bytes], Callable[[int, int], bytes]],
              width: int, keep_first: bool = False) -> DataFrame:
    """Those ``places`` (``row_key, span``) whose symbols also stand at another place.

    ``cut`` prepares a text and returns a function that gives the bytes between two positions.  With
    ``keep_first`` the first of the places with equal symbols is left out.
    """
    wanted = places.groupBy("row_key").agg(F.collect_set("span").alias("wanted"))
    read = saved(texts.join(wanted, "row_key").mapInArrow(
        _read(cut, width), "row_key long, span long, digest binary"), "places")
    # The places to leave out are told by text and position, so that no large group of copies meets in one task.
    left_out = read.groupBy("digest").agg(
        F.count("*").alias("places"), F.min(F.struct("row_key", "span")).alias("first")).filter(
        F.lit(keep_first) | (F.col("places") == 1)).select("first.*")
    return read.select("row_key", "span").join(left_out, ["row_key", "span"], "left_anti")
