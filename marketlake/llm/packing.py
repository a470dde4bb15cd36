"""Pack texts into training sequences of fixed length by constrained best fit.

Texts longer than a sequence are cut into pieces.  Pieces are placed in order of
falling length, each into the fullest sequence that still has room and no conflict:
a sequence takes at most one text of a group of duplicates, and at most ``per_source``
pieces of each source.  Open sequences are ordered by the room they have left and
carry bitmaps of what they hold; the search goes on to the next larger room until
a compatible sequence turns up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.expressions import words
from marketlake.llm.simhash import near_duplicate_groups
from marketlake.llm.tables import ascii_lower, documents, prepare_workers

SEQUENCE_WORDS = 2048
PER_SOURCE = 8
#: Pieces packed together; every batch but the last of a partition is full.
BATCH_PIECES = 20_000


def best_fit(lengths: list[int], sources: list, groups: list, capacity: int, per_source: int) -> list[int]:
    """The bin of each piece; every length must be between 1 and ``capacity``.

    A source's bitmap has ``per_source`` bits, filled from the lowest.  Bins with
    equal room and equal bitmaps are interchangeable and are tried as one.
    """
    shared = {g: i for i, (g, n) in enumerate(Counter(groups).items()) if n > 1}
    source_at = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}
    full = (1 << per_source) - 1
    rooms: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(dict)
    present = 0  # bit r is set if a bin has room r
    placed, bins = [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n, at = lengths[i], source_at[sources[i]]
        group = 1 << shared[groups[i]] if groups[i] in shared else 0
        room, found = n, None
        while found is None and (above := present >> room):
            room += (above & -above).bit_length() - 1
            found = next((held for held in rooms[room]
                          if not held[1] & group and (held[0] >> at) & full != full), None)
            room += found is None
        if found is None:
            room, found, chosen = capacity, (0, 0), bins
            bins += 1
        else:
            same = rooms[room][found]
            chosen = same.pop()
            if not same:
                del rooms[room][found]
                if not rooms[room]:
                    present &= ~(1 << room)
        placed[i] = chosen
        if room > n:
            taken = (found[0] >> at) & full
            held = (found[0] | (taken + 1) << at, found[1] | group)
            rooms[room - n].setdefault(held, []).append(chosen)
            present |= 1 << room - n
    return placed


def _pack(capacity: int, per_source: int, batch_pieces: int):
    def packed(table: pa.Table, prefix: str) -> pa.RecordBatch:
        n = table.column("n_words").to_pylist()
        bins = best_fit(n, table.column("source").to_pylist(), table.column("duplicates").to_pylist(),
                        capacity, per_source)
        used, offsets = Counter(), []
        for b, k in zip(bins, n):
            offsets.append(used[b])
            used[b] += k
        out = table.select(["doc_id", "piece", "first_word", "n_words"])
        return out.append_column("sequence_id", pa.array([f"{prefix}-{b}" for b in bins])).append_column(
            "offset", pa.array(offsets, pa.int32())).combine_chunks().to_batches()[0]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        partition, done, held = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= batch_pieces:
                table = pa.Table.from_batches(held)
                yield packed(table.slice(0, batch_pieces), f"{partition}-{done}")
                held, done = table.slice(batch_pieces).combine_chunks().to_batches(), done + 1
        if sum(b.num_rows for b in held):
            yield packed(pa.Table.from_batches(held), f"{partition}-{done}")
    return work


def pack_sequences(docs: DataFrame, capacity: int = SEQUENCE_WORDS, per_source: int = PER_SOURCE,
                   batch_pieces: int = BATCH_PIECES, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", groups: DataFrame | None = None) -> DataFrame:
    """Where each piece of each text goes.

    Returns ``doc_id, piece, first_word, n_words, sequence_id, offset``: piece number
    ``piece`` of the text starts at its word ``first_word`` and stands ``offset`` words into the
    sequence.  Texts that are equal but for case and white space are duplicates; so are those with
    one ``component_id`` in ``groups``, which has ``doc_id, component_id`` as near-duplicate operators return them.
    NULL and blank texts have no words and no rows.  A NULL source is a source of
    its own.  Repeated rows are packed again, in another sequence.  Texts are dealt
    out by a hash, so any source or group of duplicates is spread over all tasks.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"),
        F.explode(F.array(words(docs[text_col]))).alias("w"))
    rows = rows.select("doc_id", "source", F.size("w").alias("total"),
                       F.xxhash64(ascii_lower(F.array_join("w", " "))).alias("duplicates")).filter("total > 0")
    if groups is not None:  # the texts are left behind by now, so only short rows are joined
        named = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id")).filter("component_id is not null")
        rows = rows.join(named, "doc_id", "left").withColumn(
            "duplicates", F.when(F.col("component_id").isNull(), F.col("duplicates")).otherwise(F.xxhash64("component_id")))
    pieces = rows.select("doc_id", "source", "total", "duplicates", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("total") - 1) / capacity).cast("int"))).alias("piece"))
    first = F.col("piece") * capacity
    pieces = pieces.select(
        "doc_id", "piece", first.alias("first_word"), F.least(F.lit(capacity), F.col("total") - first).alias("n_words"),
        "source", F.xxhash64("duplicates", "piece").alias("duplicates"))
    dealt = pieces.repartition(F.xxhash64("doc_id", "piece")).sortWithinPartitions("doc_id", "piece", "duplicates")
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(_pack(capacity, per_source, batch_pieces),
                            f"doc_id {kind}, piece int, first_word int, n_words int, sequence_id string, offset int")


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of 2,048 words that hold all documents, near duplicates apart from each other."""
    docs = documents(spark, source_dir)
    return pack_sequences(docs, groups=near_duplicate_groups(docs))
