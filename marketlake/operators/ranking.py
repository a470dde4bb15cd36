"""Ranking helpers that stay distributed when a group or the whole set is large.

* ``top_k_per_group`` keeps the k best rows of every group.  Rows are first
  ranked inside (group, salt) buckets, so a group holding a large share of the
  rows is spread over many tasks; only k rows per bucket reach the final rank.
* ``cumulative_rank`` numbers all rows in one global order and carries running
  sums, without moving every row into one task: rows are range-partitioned by
  the order, each partition is numbered locally, and partition offsets (one
  row per partition) are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import shared_dir


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_key: list[str] | None = None) -> DataFrame:
    """The k first rows of each group in ``order`` (a total order), ranked 1..k."""
    salt_src = salt_key or [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    shortlist = (salted.withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (shortlist.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))


def cumulative_rank(df: DataFrame, order: list[Column], sums: dict[str, str],
                    rank_col: str = "rank") -> DataFrame:
    """Rank rows 1..n in ``order`` (a total order) and add running sums.

    ``sums`` maps an output column to the column it accumulates; ``total_<out>``
    carries the grand total of each.  The rows are
    checkpointed once after range partitioning, so partition numbers are stable
    between the local pass and the offset pass.
    """
    shared_dir(df.sparkSession)  # make sure a checkpoint folder exists
    parts = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    local_w = (Window.partitionBy("_part").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = parts.withColumn("_n", F.count(F.lit(1)).over(local_w))
    for out, src in sums.items():
        local = local.withColumn(f"_c_{out}", F.sum(src).over(local_w))
    totals = parts.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_t_n"), *[F.sum(src).alias(f"_t_{out}") for out, src in sums.items()])
    # One row per partition: a tiny prefix sum over partition totals.
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_t_n").over(prior), F.lit(0)).alias("_o_n"),
        *[F.sum(f"_t_{out}").over(prior).alias(f"_o_{out}") for out in sums],
        *[F.sum(f"_t_{out}").over(everything).alias(f"total_{out}") for out in sums])
    joined = local.join(F.broadcast(offsets), "_part")
    cols = {rank_col: (F.col("_o_n") + F.col("_n")).cast("long")}
    for out in sums:
        cols[out] = F.col(f"_c_{out}") + F.coalesce(F.col(f"_o_{out}"), F.lit(0))
    helper = ["_part", "_n", "_o_n"] + [f"_c_{o}" for o in sums] + [f"_o_{o}" for o in sums]
    return joined.withColumns(cols).drop(*helper)
