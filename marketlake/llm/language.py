"""Language identification from word frequencies, backing off to character n-grams.

A known word adds its log frequency in each language.  A word never seen in training
is judged by its character n-grams: the longest length of which any is known counts,
then shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import documents, fold, prepare_workers

#: The classifier is fitted on about this many labelled rows of each language ...
TRAINING_ROWS = 1500
#: ... and keeps this many of each language's most frequent words.
WORDS_PER_LANGUAGE = 40_000
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
_MEMORY = 400_000  # words a worker remembers before it starts afresh


class Model:
    """Log probabilities of words and n-grams, one row per entry and one column per language."""

    def __init__(self, counts: dict[str, Counter]):
        self.languages = sorted(counts)
        grams = {lang: Counter() for lang in counts}
        for lang, words in counts.items():
            for word, n in words.items():
                for gram in self.grams(word, range(1, LONGEST_GRAM + 1)):
                    grams[lang][gram] += n
        self.words, self.word_scores = self._table(counts)
        by_length = [{lang: Counter({g: n for g, n in c.items() if len(g) == k}) for lang, c in grams.items()}
                     for k in range(1, LONGEST_GRAM + 1)]
        self.by_length = [self._table(c) for c in by_length]

    def _table(self, counts: dict[str, Counter]) -> tuple[dict[str, int], np.ndarray]:
        index = {w: i for i, w in enumerate(sorted(set().union(*counts.values())))}
        # What is unknown in a language is equally unlikely in all, however little text it has.
        size = np.array([counts[lang].total() for lang in self.languages], dtype=float)
        table = np.tile(0.5 * size / max(size.max(initial=0), 1), (len(index), 1))
        for column, lang in enumerate(self.languages):
            for word, n in counts[lang].items():
                table[index[word], column] += n
        return index, np.log(np.maximum(table, 1e-9) / np.maximum(table.sum(axis=0), 1e-9))

    @staticmethod
    def grams(word: str, lengths) -> Iterator[str]:
        padded = f" {word} "
        for k in lengths:
            for i in range(len(padded) - k + 1):
                yield padded[i:i + k]

    def unseen(self, word: str) -> np.ndarray:
        for k in range(LONGEST_GRAM, 0, -1):
            index, scores = self.by_length[k - 1]
            known = [index[g] for g in self.grams(word, [k]) if g in index]
            if known:
                return scores[known].mean(axis=0)
        return np.zeros(len(self.languages))


class Scorer:
    """Predicts texts with a model; remembers the words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.index = dict(self.model.words)
        room = np.zeros((len(self.index) + 1024, len(self.model.languages)))
        room[:len(self.index)] = self.model.word_scores
        self.scores = room

    def _learn(self, words: set[str]) -> None:
        if len(self.index) + len(words) > len(self.model.words) + _MEMORY:
            self._forget()
        needed = len(self.index) + len(words)
        if needed > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((needed, self.scores.shape[1]))])
        for word in words:
            if word not in self.index:
                self.scores[len(self.index)] = self.model.unseen(word)
                self.index[word] = len(self.index)

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall((text or "").lower())
        # The pattern also takes signs such as fractions and Roman numerals, which are no letters.
        lettered = any(map(str.isalpha, words)) or any(map(str.isalpha, "".join(words)))
        if not lettered or not self.model.languages:
            return "und", 0.0
        new = set(words).difference(self.index)
        if new:
            self._learn(new)
            if len(new) < len(set(words)) and not self.index.keys() >= set(words):
                self._learn(set(words))  # the memory was cleared in between
        total = self.scores[np.fromiter(map(self.index.__getitem__, words), dtype=np.int64)].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp((total - total[best]) / np.sqrt(len(words))).sum())


def fit(labelled: DataFrame, rows_per_language: int = TRAINING_ROWS,
        words_per_language: int = WORDS_PER_LANGUAGE) -> Model:
    """Learn from ``labelled``, which has the columns ``doc_id, text, lang``.

    Rows without a text or language are ignored.  A language with more than about
    ``rows_per_language`` rows is sampled by a hash of the id.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model({})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counted.withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= words_per_language)
    counts: dict[str, Counter] = {lang: Counter() for lang in sizes}
    for r in top.select("lang", "word", "n").collect():
        counts[r["lang"]][r["word"]] = r["n"]
    return Model(counts)


def _predict(model):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.value)
        for batch in batches:
            found = [scorer.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"),
                 pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"])
    return work


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the predicted language's share among all, 0 to 1.  NULL texts and texts
    without a letter are ``und`` with score 0, as is everything if the model has no language.
    Equal scores go to the language first in the alphabet; repeated rows get equal results.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)),
                           f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from four of five folds of the labelled ones."""
    docs = documents(spark, source_dir)
    held_out = fold(F.col("doc_id")) == 0
    model = fit(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
