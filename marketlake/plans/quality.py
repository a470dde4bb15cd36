"""Quality and inspection jobs over the delivered tables and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.contracts import (BY_NAME, LAKE_FILES, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
                                  ORDERS, STATE_REGIONS, TABLES)
from marketlake.operators import checks
from marketlake.operators import marts as mart_ops
from marketlake.plans.analytics import load_snapshot
from marketlake.sources.tables import read_table
from marketlake.contracts import ORDER_STATUSES
from marketlake.functions import conform_sql as csql
from marketlake.operators.marts_sql import star_query

# Everything a source folder holds that the profile jobs describe.
PROFILED_TABLES = tuple(c.raw for c in TABLES) + (STATE_REGIONS, LAKE_FILES)


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in PROFILED_TABLES}


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in every column of every table; an empty string is not NULL."""
    return checks.null_counts(_tables(spark, source_dir))


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every table in order, with its type, the column count and the row count."""
    return checks.dataset_profile(_tables(spark, source_dir))


def drop_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: raw order rows, rows bronze keeps, rows it drops."""
    return checks.drop_accounting(read_table(spark, source_dir, ORDERS.raw))


def timestamp_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per time column and delivery: conformed extremes, NULL and unparseable counts."""
    return checks._union([checks.timestamp_range(read_table(spark, source_dir, c.raw), c)
                          for c in (ORDERS, ORDER_ITEMS, ORDER_REVIEWS)])


def conformance_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed raw column: values, values that do not conform, and the smallest of them."""
    return checks._union([checks.conformance_rejects(read_table(spark, source_dir, c.raw), c)
                          for c in TABLES if c.typed_fields])


# Columns whose values are summed as money.
AMOUNTS = ((ORDER_ITEMS, ("price", "freight_value")), (ORDER_PAYMENTS, ("payment_value",)))


def money_overflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery and column of amounts: numbers that are too large to be part of any money total."""
    return checks._union([checks.money_left_out(read_table(spark, source_dir, c.raw), c.raw, columns)
                          for c, columns in AMOUNTS])


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and delivery: rows, distinct rows, keys and keys with conflicting rows."""
    return checks._union([checks.duplicate_rows(read_table(spark, source_dir, c.raw), c.table, c.key)
                          for c in TABLES])


# (child table, child column, parent table, parent column); tables by report name.
RELATIONSHIPS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_state", "state_regions", "state"),
)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the latest complete delivery whose reference has no parent row."""
    _, snap = load_snapshot(spark, source_dir)
    parts = [checks.orphans(getattr(snap, child), ccol, getattr(snap, parent), pcol,
                            f"{child}.{ccol}->{parent}.{pcol}")
             for child, ccol, parent, pcol in RELATIONSHIPS]
    return checks._union(parts)


def mart_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per star-schema rule: not null, unique, accepted values and relationships."""
    _, snap = load_snapshot(spark, source_dir)
    m = mart_ops.build_marts(snap)
    return checks.mart_data_tests(m.fact_orders, m.fact_order_items, m.dim_customer,
                                  m.dim_seller, m.dim_product)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first n raw orders by order_id, delivery date, then the other columns."""
    raw = read_table(spark, source_dir, BY_NAME["orders"].raw)
    return checks.preview_rows(raw, ["order_id", "ingestion_date"], n)


# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the delivered tables registered as views, what
# the job of the same name returns.  Tests run both and compare.


# Columns of the two tables that are not deliveries.
OTHER_COLUMNS = {
    STATE_REGIONS: ("state", "region"),
    LAKE_FILES: ("path", "size_bytes", "modified_at", "schema_text"),
}


def _columns(name: str) -> tuple[str, ...]:
    if name in OTHER_COLUMNS:
        return OTHER_COLUMNS[name]
    contract = next(c for c in TABLES if c.raw == name)
    return tuple(contract.source_columns) + ("ingestion_date",)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_nulls FROM {t}"
    for t in PROFILED_TABLES for c in _columns(t))

DROP_ACCOUNTING_SQL = f"""SELECT ingestion_date, count(*) AS rows_raw,
  count(*) FILTER (WHERE {csql.strict_time('order_purchase_timestamp')} IS NOT NULL) AS rows_kept,
  count(*) FILTER (WHERE {csql.strict_time('order_purchase_timestamp')} IS NULL) AS rows_dropped
  FROM {ORDERS.raw} GROUP BY ingestion_date"""

TIMESTAMP_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{c.raw}' AS table_name, '{f.source}' AS column_name, ingestion_date, "
    f"min({csql.conform(f.source, f.kind)}) AS min_ts, max({csql.conform(f.source, f.kind)}) AS max_ts, "
    f"count(*) FILTER (WHERE {f.source} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {f.source} IS NOT NULL AND {csql.conform(f.source, f.kind)} IS NULL) AS n_unparsed "
    f"FROM {c.raw} GROUP BY ingestion_date"
    for c in (ORDERS, ORDER_ITEMS, ORDER_REVIEWS) for f in c.fields if f.kind.endswith("_time"))


def _rejected(f) -> str:
    return f"{f.source} IS NOT NULL AND {csql.conform(f.source, f.kind)} IS NULL"


CONFORMANCE_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{c.raw}' AS table_name, '{f.source}' AS column_name, '{f.kind}' AS target_type, "
    f"count({f.source}) AS n_values, count(*) FILTER (WHERE {_rejected(f)}) AS n_rejected, "
    f"min({f.source}) FILTER (WHERE {_rejected(f)}) AS min_rejected FROM {c.raw}"
    for c in TABLES for f in c.typed_fields)


def _overflow(table: str, column: str) -> str:
    amount = csql.as_double(column)
    beyond = f"{amount} IS NOT NULL AND {csql.money(amount)} IS NULL"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, ingestion_date, count({amount}) AS n_amounts, "
            f"count(*) FILTER (WHERE {beyond}) AS n_left_out, max(abs({amount})) FILTER (WHERE {beyond}) "
            f"AS largest_left_out FROM {table} GROUP BY ingestion_date")


MONEY_OVERFLOW_SQL = " UNION ALL ".join(_overflow(c.raw, column) for c, columns in AMOUNTS for column in columns)


def _duplicates(c) -> str:
    cols = ", ".join(c.source_columns)
    key = ", ".join(c.key)
    return (f"SELECT '{c.table}' AS table_name, ingestion_date, CAST(sum(_rows) AS BIGINT) AS n_rows, "
            f"CAST(sum(_variants) AS BIGINT) AS n_distinct_rows, count(*) AS n_keys, "
            f"count(*) FILTER (WHERE _variants > 1) AS n_conflicting_keys FROM ("
            f"SELECT ingestion_date, {key}, sum(_copies) AS _rows, count(*) AS _variants FROM ("
            f"SELECT ingestion_date, {cols}, count(*) AS _copies FROM {c.raw} GROUP BY ALL) "
            f"GROUP BY ingestion_date, {key}) GROUP BY ingestion_date")


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(_duplicates(c) for c in TABLES)


def _parent(name: str) -> str:
    return "state_regions" if name == "state_regions" else f"s_{name}"


ORPHAN_REFERENCES_SQL = star_query(" UNION ALL ".join(
    f"SELECT '{child}.{ccol}->{parent}.{pcol}' AS relationship, count(*) AS n_child_rows, "
    f"count(*) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {_parent(parent)} WHERE {pcol} IS NOT NULL)) "
    f"AS n_orphans FROM s_{child} WHERE {ccol} IS NOT NULL"
    for child, ccol, parent, pcol in RELATIONSHIPS))

_ACCEPTED = ", ".join(f"'{s}'" for s in ORDER_STATUSES)

MART_DATA_TESTS_SQL = star_query(f"""
SELECT 'fact_orders.order_id_unique' AS rule,
  (SELECT count(*) FROM (SELECT order_id FROM fact_orders GROUP BY order_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'fact_orders.purchase_ts_not_null', count(*) FILTER (WHERE purchase_ts IS NULL) FROM fact_orders
UNION ALL SELECT 'fact_orders.order_status_accepted',
  count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN ({_ACCEPTED})) FROM fact_orders
UNION ALL SELECT 'fact_orders.customer_id_relationship',
  count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer))
  FROM fact_orders
UNION ALL SELECT 'fact_order_items.product_id_relationship',
  count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product))
  FROM fact_order_items
UNION ALL SELECT 'fact_order_items.seller_id_relationship',
  count(*) FILTER (WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM dim_seller))
  FROM fact_order_items
UNION ALL SELECT 'fact_order_items.price_not_null', count(*) FILTER (WHERE price IS NULL) FROM fact_order_items
UNION ALL SELECT 'dim_customer.region_not_null', count(*) FILTER (WHERE region IS NULL) FROM dim_customer""")

_PREVIEW_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                           ["order_id", "ingestion_date"] + [c for c in ORDERS.source_columns if c != "order_id"])

PREVIEW_ROWS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS rank,
  {", ".join(ORDERS.source_columns)}, ingestion_date
  FROM {ORDERS.raw} QUALIFY rank <= 5"""
