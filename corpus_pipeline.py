"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and is written out before the next
one starts, so that a stopped run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontamination import find_leaks
from marketlake.llm.packing import pack_sequences
from marketlake.llm.personal import fit_trees, redact
from marketlake.llm.quality import apply_rules
from marketlake.llm.simhash import near_duplicate_groups
from marketlake.llm.tables import saved


def _wrapped(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, so that no column of the input clashes with those of an operator."""
    return docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns)).alias("whole"))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return apply_rules(_wrapped(docs)).filter(F.size("broken_rules") == 0).select("whole.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    Rows are told apart by id and text, so ids may be missing or repeated.  A row without an
    id stays if no other of its group has one.
    """
    no_id = F.lit(0).cast(docs.schema["doc_id"].dataType)
    keyed = _wrapped(docs).withColumn("row_key", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", no_id).alias("id"),
        F.md5(F.coalesce("text", F.lit(""))).alias("text")))
    first = near_duplicate_groups(keyed, id_col="row_key").filter("doc_id = component_id").select(
        F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("whole.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    leaks = find_leaks(docs, benchmark).select("row_key").distinct()
    return _wrapped(docs).withColumn("row_key", F.xxhash64("doc_id", "text")).join(leaks, "row_key", "left_anti").select("whole.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return redact(_wrapped(docs), fit_trees(docs)).select(*(new.get(c, F.col("whole")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
