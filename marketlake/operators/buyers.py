"""Who buys, how much, and what together: scores of buyers and pairs of categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.marts import MONEY, Marts
from marketlake.operators.ranking import cumulative_rank
from marketlake.session import shared_dir

#: Scores run from 1 to this number.
SCORE_LEVELS = 5


def _score_cuts(buyers: DataFrame, measures: dict[str, Column]) -> dict[str, list]:
    """Per measure the values that must be exceeded for scores of 2, 3 and so on.

    With b buyers, fewer than m are worse than a value unless it exceeds the m-th smallest one, so the
    cuts are the values at the places k*b/5, rounded up.  They are read off running counts
    over the distinct values of all measures; only the cuts reach the driver.
    """
    values = buyers.select(F.explode(F.array(*(
        F.struct(F.lit(i).alias("measure"), value.cast("decimal(20,2)").alias("value"))
        for i, value in enumerate(measures.values())))).alias("v")).select("v.*")
    ranked = cumulative_rank(values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")),
                             [F.col("measure"), F.col("value")], {"seen": "n"})
    total = F.col("total_seen") / len(measures)
    upto = (F.col("seen") - F.col("measure") * total).cast("long")
    level = F.explode(F.sequence(F.lit(1), F.lit(SCORE_LEVELS - 1))).alias("level")
    cuts = ranked.select("measure", "value", "n", upto.alias("upto"), total.cast("long").alias("total"), level).where(
        (SCORE_LEVELS * F.col("upto") >= F.col("level") * F.col("total"))
        & (SCORE_LEVELS * (F.col("upto") - F.col("n")) < F.col("level") * F.col("total")))
    found = cuts.select("measure", "value").collect()
    return {name: [r["value"] for r in found if r["measure"] == i] for i, name in enumerate(measures)}


def buyer_value_scores(m: Marts) -> DataFrame:
    """Each buyer's latest purchase, orders and spending, and how these compare with all buyers.

    A score is one more than the whole fifths of all buyers that are strictly worse, so equal buyers score alike.
    """
    people = m.dim_customer.select("customer_id", F.col("customer_unique_id").alias("buyer_id")).where("buyer_id is not null")
    buyers = m.fact_orders.select("customer_id", "purchase_ts", "items_price").join(people, "customer_id").groupBy("buyer_id").agg(
        F.to_date(F.max("purchase_ts")).alias("last_purchase"), F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("items_price").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("spent"))
    measures = {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("n_orders"), "value_score": F.col("spent")}
    # Saved, as the cuts are read off all buyers before any can be scored.
    shared_dir(buyers.sparkSession)
    buyers = buyers.checkpoint(eager=True)
    cuts = _score_cuts(buyers, measures)

    def score(name: str) -> Column:
        above = (F.when(measures[name] > F.lit(cut), 1).otherwise(0) for cut in cuts[name])
        return sum(above, F.lit(1)).cast("int").alias(name)
    return buyers.select("*", *map(score, measures))


def category_affinity(m: Marts) -> DataFrame:
    """How much likelier than by chance the same buyers buy from two categories.

    Buyers with the same set of categories are counted first.  Pairs are built once for each
    different set, so their number does not grow with that of the buyers.
    """
    people = m.dim_customer.select("customer_id", "customer_unique_id").where("customer_unique_id is not null")
    bought = (m.fact_order_items.select("customer_id", "product_id").join(people, "customer_id")
              .join(m.dim_product.select("product_id", "category"), "product_id", "left")
              .select("customer_unique_id", F.coalesce("category", F.lit("unknown")).alias("category")))
    sets = bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("category")).alias("categories")).groupBy(
        "categories").agg(F.count(F.lit(1)).alias("buyers"))
    single = sets.select(F.explode("categories").alias("category"), "buyers").groupBy("category").agg(F.sum("buyers").alias("n"))
    pairs = F.flatten(F.transform("categories", lambda a, i: F.transform(
        F.slice("categories", i + 2, F.size("categories")), lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    both = sets.select(F.explode(pairs).alias("pair"), "buyers").groupBy("pair").agg(F.sum("buyers").alias("n_both")).select(
        "pair.*", "n_both")
    everyone = sets.agg(F.sum("buyers")).scalar()
    return (both.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("n_a")), "category_a")
            .join(single.select(F.col("category").alias("category_b"), F.col("n").alias("n_b")), "category_b")
            .select("category_a", "category_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") / F.col("n_a") * (everyone / F.col("n_b"))).alias("lift")))
