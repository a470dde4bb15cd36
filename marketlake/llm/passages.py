"""Remove long passages of words that a collection holds more than once.

Windows of ``width`` words are the edges of a de Bruijn graph.  Repeated stretches without
branches are compacted into paths, and the words of each path are compared at its places in
the texts (see ``paths``).  Where copies branch off from each other, their windows are
compared one by one (see ``repeats``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.repeats import Unit, covered, repeated_spans, word_symbols
from marketlake.llm.tables import documents, identified, prepare_workers
from marketlake.llm.windows import Rolling

#: Words in a passage that counts as repeated.
PASSAGE_WORDS = 35


def _edges(width: int):
    def payload(_: bytes, symbols: np.ndarray, start: np.ndarray, n: np.ndarray) -> list[bytes]:
        return [Rolling(symbols[s:s + k + width - 1]).all_of(width).tobytes() for s, k in zip(start, n)]
    return payload


def _equal_edges(payloads: list[bytes], _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.frombuffer(b"".join(payloads), dtype=np.uint64)
    _, first, which, count = np.unique(edges, return_index=True, return_inverse=True, return_counts=True)
    return count[which] > 1, first[which] != np.arange(len(edges))


def _cut_words(text: bytes) -> Callable[[int, int], bytes]:
    words = text.split()
    return lambda start, end: b" ".join(words[start:end])


def word_unit(width: int) -> Unit:
    return Unit(word_symbols, width, max(1, width // 4), _edges(width), _equal_edges, _cut_words)


def _strip(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                   batch.column("spans").to_pylist()):
                words = (text or b"").split()
                gone = covered(len(words), spans, width)
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if spans else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return work


def remove_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS, keep_first: bool = False,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's text without the words of passages found anywhere else.

    Returns ``doc_id, n_words, n_removed, kept_text``, one row per input row.
    Words are runs of anything but white space and are compared unchanged.  A
    word goes if any window of ``width`` words around it also starts elsewhere
    in the collection, the same text included; with ``keep_first`` one
    occurrence of each window stays.  Kept words are joined by single spaces.
    NULL and empty texts have no words and give an empty text; a repeated row
    counts as another text.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = identified(docs, id_col, text_col)
    spans = repeated_spans(texts, word_unit(width), keep_first)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _strip(width), f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of 35 words, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
