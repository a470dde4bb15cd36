"""Find passages of a benchmark in a collection, reworded ones included.

Passages that share several telling words with the benchmark become TF-IDF vectors.
A randomised singular value decomposition of that matrix, summed up by the tasks,
gives a latent space in which words that occur together lie close.  Passages near a
benchmark item there are candidates; a candidate counts if enough of the item's words
follow each other in the same order, and so do those of its answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import documents, identified, prepare_workers, saved

#: Items of a block, which has a latent space of its own.  They differ in length by a factor
#: of two at most, as a passage is measured by the longest: a short item would get lost in it.
BLOCK_ITEMS = 256
#: Items searched for in one scan of the texts.  They are sent to the tasks; larger benchmarks take more scans.
SCAN_ITEMS = 16_384
#: The rarest words of each item, this share of its different words, tell where a passage is from.
TELLING_SHARE = 0.5
#: Telling words that a passage must share with the benchmark to become a vector.
LEAST_SHARED = 4
LEAST_COSINE = 0.4
#: Share of an item's words, and of its answer's, that must follow in order.
LEAST_IN_ORDER = 0.6
LEAST_OF_ANSWER = 0.4
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").encode().translate(_PLAIN).split()


def in_order(item: list[bytes], passage: list[bytes]) -> int:
    """The length of the longest common subsequence, one bit per word of ``item``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in passage:
        if here := row & places.get(word, 0):
            row = ((row + here) | (row - here)) & full
    return len(item) - row.bit_count()


class Items:
    """A block of benchmark items and the vocabulary they span."""

    def __init__(self, rows: list[tuple]):
        self.ids = [r[0] for r in rows]
        self.words = [plain_words(r[1]) for r in rows]
        # Without a column for it, the answer is what stands after the last question or line.
        self.answers = [plain_words(r[2]) if r[2] else w[-max(1, len(w) // 4):] for r, w in zip(rows, self.words)]
        self.index = {w: i for i, w in enumerate(sorted(set().union(*self.words)))}
        self.longest = max(map(len, self.words))
        self.weight = np.zeros(len(self.index), np.float32)

    def weigh(self, texts_with: dict[bytes, int], texts: int) -> None:
        """Give the telling words their inverse document frequency and all others none."""
        for words in self.words:
            rare = sorted(set(words), key=lambda w: (texts_with.get(w, 0), w))
            for word in rare[:math.ceil(TELLING_SHARE * len(rare))]:
                self.weight[self.index[word]] = math.log(1 + (texts + 1) / (texts_with.get(word, 0) + 1))

    def telling(self, words: list[bytes]) -> list[int]:
        return [i for i in map(self.index.get, words) if i is not None and self.weight[i] > 0]

    def project(self, feature: np.ndarray, length: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages times ``basis``, and the unit-length TF-IDF weight of each of their words.

        ``feature`` holds the words of one passage after another, ``length`` how many each has.
        """
        weight = self.weight[feature]
        first = np.cumsum(length) - length
        weight = weight / np.repeat(np.sqrt(np.add.reduceat(weight ** 2, first)), length)
        rows = basis[feature]
        rows *= weight[:, None]
        return np.add.reduceat(rows, first), weight


def blocks_of(rows: list[tuple]) -> list[Items]:
    """The items in blocks of similar length."""
    by_length: dict[int, list[tuple]] = {}
    for row in rows:
        if words := plain_words(row[1]):
            by_length.setdefault(len(words).bit_length(), []).append(row)
    return [Items(same[low:low + BLOCK_ITEMS]) for _, same in sorted(by_length.items()) for low in range(0, len(same), BLOCK_ITEMS)]


def _frequencies(blocks):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen = frozenset().union(*(items.index for items in blocks.value)), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(vocabulary.intersection(plain_words(text)))
            seen[b""] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})
    return work


def _passages(blocks):
    """For each block, the windows of twice its longest item that hold enough of its telling words."""
    def windows(block: Items, words: list[bytes], telling: dict[bytes, int], least: int) -> Iterator[tuple]:
        step = block.longest
        by_step: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            if w in telling:
                by_step.setdefault(i // step, []).append(telling[w])
        for k in sorted({k - d for k in by_step for d in (0, 1) if k >= d}):
            found = by_step.get(k, []) + by_step.get(k + 1, [])
            if len(set(found)) >= least:
                yield k * step, found, b" ".join(words[k * step:(k + 2) * step])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [(n, block, {w: i for w, i in block.index.items() if block.weight[i] > 0},
                   min(LEAST_SHARED, min(len(set(block.telling(words))) for words in block.words)))
                  for n, block in enumerate(blocks.value)]
        for batch in batches:
            out = []
            for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text").to_pylist()):
                words = plain_words(text)
                different = set(words)
                for n, block, telling, least in wanted:
                    if len(telling.keys() & different) >= least:
                        out += [(n, key, *window) for window in windows(block, words, telling, least)]
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["block", "row_key", "first_word", "features", "passage"])
    return work


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            part = batch.slice(low, rows)
            features = part.column("features")
            yield part, features.flatten().to_numpy(), features.value_lengths().to_numpy()


def _add_products(total: np.ndarray, feature: np.ndarray, length: np.ndarray, weight: np.ndarray,
                  projected: np.ndarray) -> None:
    order = np.argsort(feature, kind="stable")
    used, first = np.unique(feature[order], return_index=True)
    rows = projected[np.repeat(np.arange(len(length)), length)[order]]
    rows *= weight[order, None]
    total[used] += np.add.reduceat(rows, first)


def _gram_product(items, basis):
    """Each task's share of A'A times ``basis``, A being the matrix of all passages."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, right = items.value, basis.value
        total = np.zeros(right.shape, np.float32)
        for _, feature, length in _parts(batches):
            projected, weight = block.project(feature, length, right)
            _add_products(total, feature, length, weight, projected)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_pydict({"feature": pa.array(used, pa.int32()), "part": pa.array(
            [total[i].tobytes() for i in used], pa.binary())})
    return work


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the tasks' shares; all parts of a feature arrive in one partition."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for feature, part in zip(batch.column("feature").to_pylist(), batch.column("part").to_pylist()):
            value = np.frombuffer(part, np.float32)
            total[feature] = total[feature] + value if feature in total else value
    yield pa.RecordBatch.from_pydict({"feature": pa.array(total.keys(), pa.int32()), "part": pa.array(
        [v.tobytes() for v in total.values()], pa.binary())})


def latent_space(passages: DataFrame, items: Items, shared, rounds: int = 2) -> np.ndarray:
    """An orthonormal basis of the leading right singular vectors, one row per word.

    The benchmark's own items join the passages, so that each has a direction.
    """
    context = passages.sparkSession.sparkContext
    own = [items.telling(words) for words in items.words]
    feature, length = np.concatenate(own).astype(int), np.array(list(map(len, own)))
    rank = min(len(items.index), len(own) + 16)
    basis = np.random.default_rng(5).standard_normal((len(items.index), rank)).astype(np.float32)
    for _ in range(rounds):
        product = np.zeros_like(basis)
        for row in passages.select("features").mapInArrow(
                _gram_product(shared, context.broadcast(basis)), "feature int, part binary"
        ).repartition("feature").mapInArrow(_sum_up, "feature int, part binary").collect():
            product[row["feature"]] = np.frombuffer(row["part"], np.float32)
        scale = max(1.0, float(np.abs(product).max()))
        projected, weight = items.project(feature, length, basis)
        _add_products(product, feature, length, weight, scale * projected)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def _matches(items, basis):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, space = items.value, basis.value
        own = [block.telling(words) for words in block.words]
        targets = block.project(np.concatenate(own).astype(int), np.array(list(map(len, own))), space)[0]
        for batch, feature, length in _parts(batches):
            out = []
            cosines = block.project(feature, length, space)[0] @ targets.T
            near = cosines >= LEAST_COSINE
            close = np.flatnonzero(near.any(axis=1))
            few = batch.take(pa.array(close))
            for row, key, first, passage in zip(close.tolist(), *(
                    few.column(c).to_pylist() for c in ("row_key", "first_word", "passage"))):
                words = passage.split()
                for i in np.flatnonzero(near[row]).tolist():
                    item, answer = block.words[i], block.answers[i]
                    share = in_order(item, words) / len(item)
                    if share >= LEAST_IN_ORDER and in_order(answer, words) >= LEAST_OF_ANSWER * len(answer):
                        out.append((key, i, first, min(1.0, float(cosines[row, i])), share))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()))],
                ["row_key", "item", "first_word", "cosine", "in_order"])
    return work


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Which texts hold which benchmark items.

    Returns ``row_key, doc_id, item_id, first_word, cosine, in_order``: one row per text and item,
    with the start of the best matching passage and the share of the item's words
    found in order.  ``row_key`` is that of ``tables.identified``.  NULL and empty texts and
    items match nothing; repeated rows are reported once each; an empty
    benchmark gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = identified(docs, id_col, text_col)
    answer = benchmark[answer_col].cast("string") if answer_col else F.lit(None).cast("string")
    listed = benchmark.select(benchmark[item_col].alias("item_id"), benchmark[item_text_col].alias("text"), answer.alias("answer"))
    scans = max(1, math.ceil(listed.count() / SCAN_ITEMS))
    item_type = listed.schema["item_id"].dataType
    share = spark.sparkContext.broadcast
    found = []
    for scan in range(scans):
        blocks = blocks_of([tuple(r) for r in listed.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).collect()])
        if not blocks:
            continue
        seen = {bytes(r["word"]): r["n"] for r in texts.select("text").mapInArrow(
            _frequencies(share(blocks)), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
        total = max(seen.pop(b"", 0), 1)
        for items in blocks:
            items.weigh(seen, total)
        every_passage = saved(texts.select("row_key", "text").mapInArrow(
            _passages(share(blocks)), "block int, row_key long, first_word long, features array<int>, passage binary"), "passages")
        for n, items in enumerate(blocks):
            passages, shared = every_passage.filter(F.col("block") == n).drop("block"), share(items)
            basis = share(latent_space(passages, items, shared))
            names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {item_type.simpleString()}")
            found.append(passages.mapInArrow(
                _matches(shared, basis), "row_key long, item int, first_word long, cosine double, in_order double"
            ).groupBy("row_key", "item").agg(F.max(F.struct("in_order", "cosine", "first_word")).alias("best")).join(names, "item"))
    if not found:
        return texts.limit(0).select("row_key", "doc_id", F.lit(None).cast(item_type).alias("item_id"), *(
            F.lit(None).cast(t).alias(c) for c, t in (("first_word", "long"), ("cosine", "double"), ("in_order", "double"))))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return texts.select("row_key", "doc_id").join(every, "row_key").select(
        "row_key", "doc_id", "item_id", "best.first_word", "best.cosine", "best.in_order")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark, and which."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return find_leaks(documents(spark, source_dir), benchmark).drop("row_key")
