"""Data checks and profiles: one aggregate pass per table, results in long form.

Each check computes all of a table's measures in a single ``agg`` (one scan,
partial aggregation before the shuffle) and then unpivots the one wide row
into one row per column with ``stack``.  Tables are combined with
``unionByName``, so a whole lake is checked by one Spark plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import ORDER_STATUSES, TableContract
from marketlake.functions.conform import conform, rejected, strict_time
from marketlake.operators.marts import MONEY


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _stack(df: DataFrame, keep: list[str], entries: list[tuple[str, list[str]]],
           names: list[str]) -> DataFrame:
    """Unpivot: one output row per entry (label, value columns...)."""
    if any(len(cols) != len(names) - 1 for _, cols in entries):
        raise ValueError("every entry needs one value column per output name after the label")
    parts = []
    for label, cols in entries:
        parts.append("'" + label.replace("'", "\\'") + "'")
        parts += [_quote(c) for c in cols]
    expr = f"stack({len(entries)}, {', '.join(parts)}) as ({', '.join(names)})"
    return df.select(*keep, F.expr(expr))


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n_rows, n_nulls) for every column of every table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_n")]
        aggs += [F.count_if(F.col(_quote(c)).isNull()).alias(f"_z{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(*aggs)
        long = _stack(wide, ["_n"], [(c, [f"_z{i}"]) for i, c in enumerate(df.columns)],
                      ["column_name", "n_nulls"])
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("_n").alias("n_rows"), F.col("n_nulls").cast("long")))
    return _union(parts)


def drop_accounting(raw_orders: DataFrame) -> DataFrame:
    """Per delivery: raw order rows, rows with a conforming purchase time, and the rest."""
    kept = strict_time("order_purchase_timestamp").isNotNull()
    return (raw_orders.groupBy("ingestion_date")
            .agg(F.count(F.lit(1)).alias("rows_raw"), F.count_if(kept).alias("rows_kept"))
            .withColumn("rows_dropped", F.col("rows_raw") - F.col("rows_kept")))


def timestamp_range(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Per time column and delivery: conformed extremes, NULL and unparseable counts.

    Each value is conformed once in a projection; the aggregate then reads the
    typed value and the raw text side by side.
    """
    fields = [f for f in contract.fields if f.kind.endswith("_time")]
    typed = raw.select("ingestion_date", *[c for i, f in enumerate(fields) for c in (
        F.col(f.source).alias(f"_s{i}"), conform(F.col(f.source), f.kind).alias(f"_t{i}"))])
    aggs = []
    for i, _ in enumerate(fields):
        text, value = F.col(f"_s{i}"), F.col(f"_t{i}")
        aggs += [F.min(value).alias(f"_lo{i}"), F.max(value).alias(f"_hi{i}"),
                 F.count_if(text.isNull()).alias(f"_n{i}"),
                 F.count_if(text.isNotNull() & value.isNull()).alias(f"_u{i}")]
    wide = typed.groupBy("ingestion_date").agg(*aggs)
    long = _stack(wide, ["ingestion_date"],
                  [(f.source, [f"_lo{i}", f"_hi{i}", f"_n{i}", f"_u{i}"]) for i, f in enumerate(fields)],
                  ["column_name", "min_ts", "max_ts", "n_null", "n_unparsed"])
    return long.select(F.lit(contract.raw).alias("table_name"), "column_name", "ingestion_date",
                       "min_ts", "max_ts", F.col("n_null").cast("long"), F.col("n_unparsed").cast("long"))


def conformance_rejects(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Per typed column: non-null values, those that do not conform, and the smallest of them."""
    fields = contract.typed_fields
    flagged = raw.select(*[c for i, f in enumerate(fields) for c in (
        F.col(f.source).alias(f"_s{i}"), rejected(f.source, f.kind).alias(f"_b{i}"))])
    aggs = []
    for i, _ in enumerate(fields):
        text, bad = F.col(f"_s{i}"), F.col(f"_b{i}")
        aggs += [F.count(text).alias(f"_v{i}"), F.count_if(bad).alias(f"_r{i}"),
                 F.min(F.when(bad, text)).alias(f"_m{i}")]
    wide = flagged.agg(*aggs)
    long = _stack(wide, [], [(f.source, [f"_v{i}", f"_r{i}", f"_m{i}"]) for i, f in enumerate(fields)],
                  ["column_name", "n_values", "n_rejected", "min_rejected"])
    kinds = F.create_map(*[x for f in fields for x in (F.lit(f.source), F.lit(f.kind))])
    return long.select(F.lit(contract.raw).alias("table_name"), "column_name",
                       kinds[F.col("column_name")].alias("target_type"),
                       F.col("n_values").cast("long"), F.col("n_rejected").cast("long"), "min_rejected")


def money_left_out(raw: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per delivery and column of amounts: valid numbers, and those too large for the money type.

    Totals are sums of ``MONEY`` values, so an amount beyond its range is missing from them.
    """
    typed = raw.select("ingestion_date", *(conform(F.col(c), "double").alias(c) for c in columns))
    wide = typed.groupBy("ingestion_date").agg(*(x for i, c in enumerate(columns) for x in (
        F.count(c).alias(f"_v{i}"), F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(MONEY).isNull()).alias(f"_o{i}"),
        F.max(F.when(F.col(c).try_cast(MONEY).isNull(), F.abs(c))).alias(f"_m{i}"))))
    long = _stack(wide, ["ingestion_date"], [(c, [f"_v{i}", f"_o{i}", f"_m{i}"]) for i, c in enumerate(columns)],
                  ["column_name", "n_amounts", "n_left_out", "largest_left_out"])
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "ingestion_date",
                       "n_amounts", "n_left_out", "largest_left_out")


def duplicate_rows(raw: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """Per delivery: rows, distinct rows, distinct keys and keys with conflicting rows.

    Rows and keys compare as raw text with NULLs equal, which grouping gives.
    """
    cols = [c for c in raw.columns if c != "ingestion_date"]
    rows = raw.groupBy("ingestion_date", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    keys = rows.groupBy("ingestion_date", *key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return (keys.groupBy("ingestion_date").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_variants").cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_variants") > 1).alias("n_conflicting_keys"))
        .select(F.lit(table_name).alias("table_name"), "*"))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            name: str) -> DataFrame:
    """(relationship, n_child_rows, n_orphans): child values no parent row has."""
    values = child.select(F.col(child_col).alias("_v")).where(F.col("_v").isNotNull())
    # Pre-aggregate the child side: each distinct value carries its row count,
    # so a value held by a large share of the rows is one row in the join.
    counted = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_col).alias("_v")).distinct().withColumn("_found", F.lit(True))
    joined = counted.join(parents, "_v", "left")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_child_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("n_orphans")).select(F.lit(name).alias("relationship"), "*")


def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: position, name, type, column count and row count."""
    spark = next(iter(tables.values())).sparkSession
    meta = [(name, i + 1, f.name, f.dataType.simpleString(), len(df.schema.fields))
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("position", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType()),
                           T.StructField("n_columns", T.IntegerType())])
    columns = spark.createDataFrame(meta, schema)
    counts = _union([df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()])
    return columns.join(counts, "table_name", "left")


def preview_rows(df: DataFrame, first: list[str], n: int = 5) -> DataFrame:
    """The first n rows in a total order (``first`` columns, then the rest), ranked 1..n.

    ``orderBy().limit()`` plans as a top-n: each task keeps its n best rows.
    """
    order = [F.asc_nulls_first(c) for c in first]
    order += [F.asc_nulls_first(c) for c in df.columns if c not in first]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *df.columns)


# ----------------------------------------------------------- mart tests

@dataclass(frozen=True)
class TableRules:
    """What must hold for the rows of a table; each rule bears the name ``<table>.<column>_<kind>``."""

    table: str
    unique: str | None = None
    not_null: tuple[str, ...] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    relationship: Mapping[str, DataFrame] = field(default_factory=dict)  # column -> table whose column of that name has it

    def violations(self, rows: DataFrame) -> DataFrame:
        """``rule, violations`` for every rule, all counted in one pass over the rows."""
        found = {f"{c}_not_null": F.col(c).isNull() for c in self.not_null}
        found |= {f"{c}_accepted": F.col(c).isNull() | ~F.col(c).isin(*values) for c, values in self.accepted.items()}
        for c, parent in self.relationship.items():
            rows = rows.join(parent.select(c, F.lit(True).alias(f"_{c}")).distinct(), c, "left")
            found[f"{c}_relationship"] = F.col(f"_{c}").isNull()
        counts = [F.count_if(bad).alias(name) for name, bad in found.items()]
        if self.unique:  # the rows of a key are counted first, together with their other violations
            name = f"{self.unique}_unique"
            rows = rows.groupBy(self.unique).agg((F.count(F.lit(1)) > 1).alias(name), *counts)
            counts = [F.count_if(name).alias(name), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in found)]
            found = {name: None, **found}
        pairs = [F.struct(F.lit(f"{self.table}.{c}").alias("rule"), F.col(c).cast("long").alias("violations")) for c in found]
        return rows.agg(*counts).select(F.inline(F.array(*pairs)))


def mart_data_tests(fact_orders: DataFrame, fact_order_items: DataFrame, dim_customer: DataFrame,
                    dim_seller: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Violations per rule: not null, unique, accepted values and relationships."""
    return _union([
        TableRules("fact_orders", unique="order_id", not_null=("purchase_ts",), accepted={"order_status": ORDER_STATUSES},
                   relationship={"customer_id": dim_customer}).violations(fact_orders),
        TableRules("fact_order_items", not_null=("price",),
                   relationship={"product_id": dim_product, "seller_id": dim_seller}).violations(fact_order_items),
        TableRules("dim_customer", not_null=("region",)).violations(dim_customer)])
