"""Compress vectors to short codes: one codebook entry for each of their parts.

All arithmetic is on whole numbers, so the same rows give the same codes however
they are spread.  The squared distance of a part to an entry is measured on their
Walsh-Hadamard transforms, where it is the same but for a constant factor.  The
transform gathers what neighbouring components have in common in its first (slowly
changing) coordinates.  Differences are added up in this order, and an entry is left
out as soon as its sum exceeds the full distance of another one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import prepare_workers, saved

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Sums of squares stay within 64 bits for components below this, whatever the padded width up to 64.
_SMALL = 1 << 24
#: Scaled components beyond this count as not finite.
LARGEST = 1 << 40


@functools.lru_cache(maxsize=8)
def walsh(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), dtype=np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((matrix[:, 1:] != matrix[:, :-1]).sum(axis=1))]


def transform(parts: np.ndarray) -> np.ndarray:
    """Pad the last axis with zeros to a power of two and transform it."""
    width = 1 << max(0, parts.shape[-1] - 1).bit_length()
    padded = np.zeros((*parts.shape[:-1], width), dtype=parts.dtype)
    padded[..., :parts.shape[-1]] = parts
    return padded @ walsh(width).T.astype(parts.dtype)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first one among equals, and its squared distance."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) >= _SMALL or parts.shape[1] > 64:
        parts, entries = parts.astype(object), entries.astype(object)  # whole numbers of any size
    a, b = transform(parts), transform(entries)
    width, rows = a.shape[1], np.arange(len(a))
    first = max(1, width // 4)
    sums = ((a[:, None, :first] - b[None, :, :first]) ** 2).sum(axis=2)
    guess = sums.argmin(axis=1)
    bound = ((a - b[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    for at in range(first, width, first):
        total = total + ((a[row, at:at + first] - b[entry, at:at + first]) ** 2).sum(axis=1)
        alive = total <= bound[row]
        row, entry, total = row[alive], entry[alive], total[alive]
    order = np.lexsort((entry, total, row)) if total.dtype != object else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], total[i], entry[i])), dtype=int)
    best = order[np.searchsorted(row[order], rows)]
    return entry[best], total[best] // width


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """``[part, row, component]``; a length that doesn't divide evenly is filled up with zeros."""
    width = -(-vectors.shape[1] // parts)
    filled = np.zeros((len(vectors), parts * width), dtype=np.int64)
    filled[:, :vectors.shape[1]] = vectors
    return filled.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def _sums(codebooks: np.ndarray):
    """Per part and entry: how many parts are nearest to it, and their sum."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(codebooks.shape[:2], dtype=np.int64)
        total = np.zeros(codebooks.shape, dtype=object)
        for batch in batches:
            for k, part in enumerate(_cut(_matrix(batch.column("vector")), len(codebooks))):
                code, _ = nearest(part, codebooks[k])
                count[k] += np.bincount(code, minlength=len(codebooks[k]))
                sums = np.zeros(codebooks[k].shape, dtype=np.int64)
                np.add.at(sums, code, part)
                total[k] += sums
        part, entry = np.nonzero(count)
        if len(part):
            width = codebooks.shape[2]
            yield pa.RecordBatch.from_pydict({
                "part": np.repeat(part, width), "entry": np.repeat(entry, width), "place": np.tile(np.arange(width), len(part)),
                "count": np.repeat(count[part, entry], width),
                "total": pa.array([str(x) for x in total[part, entry].ravel()])})
    return work


def _codes(codebooks: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, codebooks[k]) for k, part in enumerate(_cut(_matrix(batch.column("vector")), len(codebooks)))]
            errors = [sum(int(e[i]) for _, e in found) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("label"),
                pa.array(np.stack([c for c, _ in found], axis=1).astype(np.uint8).tolist(), pa.list_(pa.int32())),
                pa.array([e if e < 1 << 63 else None for e in errors], pa.int64())], ["vec_id", "label", "code", "error"])
    return work


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label", scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with components as whole numbers, rounded down after scaling.

    Vectors that are NULL or empty, or hold a NULL, NaN, infinity or a scaled
    component beyond ``LARGEST``, are left out, and so are those that differ in
    length from most.
    """
    rows = vectors.select(
        vectors[id_col].alias("vec_id"), vectors[label_col].alias("label"),
        F.transform(vectors[vector_col], lambda x: x.cast("double") * scale).alias("x")).filter(
            (F.size("x") > 0) & F.forall("x", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))
    rows = saved(rows.select("vec_id", "label", F.transform("x", lambda x: F.floor(x).cast("long")).alias("vector")), "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.filter(F.size("vector") == (usual.n if usual else 0))


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[part, entry, component]`` for rows of ``whole_vectors``.

    They start as the vectors with the smallest ids (of a repeated id, the smallest
    vector; NULL ids never) and move to the mean, rounded down, of the parts
    nearest to them.  Only the codebooks and their sums pass through the driver:
    ``entries`` times the length of a vector.
    """
    first = rows.filter("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(entries)
    seeds = np.array([r.vector for r in first.collect()], dtype=np.int64)
    if not len(seeds):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    codebooks = _cut(seeds, parts).copy()
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(
            _sums(codebooks), "part long, entry long, place long, count long, total string").groupBy("part", "entry", "place").agg(
                F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for r in sums.collect():
            codebooks[r.part, r.entry, r.place] = int(r.total) // r["count"]
    return codebooks


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: the nearest entry of each part, and the squared distances added up.

    An error beyond 64 bits is NULL.  Without codebooks there is no row.
    """
    prepare_workers(rows.sparkSession)
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return rows.filter(F.lit(codebooks.shape[1] > 0)).mapInArrow(
        _codes(codebooks), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, error long")


def decode(codes: DataFrame, codebooks: np.ndarray, length: int, scale: int = SCALE) -> DataFrame:
    """Add ``vector``: the entries that a code names, joined and scaled back."""
    table = F.array(*(F.array(*(F.array(*(F.lit(int(x)) for x in entry)) for entry in part)) for part in codebooks))
    whole = F.flatten(F.transform("code", lambda c, part: F.get(F.get(table, part), c)))
    return codes.withColumn("vector", F.transform(F.slice(whole, 1, length), lambda x: x / F.lit(scale)))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of its label and a digest of the codebooks."""
    prepare_workers(spark)
    rows = whole_vectors(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))
    codebooks = fit_codebooks(rows)
    coded = saved(encode(rows, codebooks), "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256).alias("codebooks_sha256"))
