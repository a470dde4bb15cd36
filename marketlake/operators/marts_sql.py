"""The star schema of the latest complete delivery, stated as DuckDB SQL.

``STAR_SCHEMA_CTES`` is a list of common table expressions over the delivered
tables (registered as views under their names): the latest complete delivery,
its snapshot, kept orders, both facts, the four dimensions and the enriched
item and order views the measures group.  Reference SQL of a measure is
``WITH`` + these + its own final ``SELECT``.
"""

from __future__ import annotations

from marketlake.contracts import TABLES
from marketlake.functions.conform_sql import (as_double, as_int, desc_nulls_last, lenient_time,
                                              money, strict_time, trimmed)
from marketlake.operators.marts import ORDER_PREFERENCE


def _latest() -> str:
    present = " UNION ALL ".join(
        f"SELECT DISTINCT '{c.table}' AS t, ingestion_date FROM {c.raw}" for c in TABLES)
    return (f"latest AS (SELECT max(ingestion_date) AS d FROM (SELECT ingestion_date, "
            f"count(DISTINCT t) AS n FROM ({present}) GROUP BY ingestion_date) WHERE n = {len(TABLES)})")


def _snapshots() -> str:
    return ", ".join(f"s_{c.table} AS (SELECT * FROM {c.raw} "
                     f"WHERE ingestion_date = (SELECT d FROM latest))" for c in TABLES)


def greatest_row(table: str, key: list[str], others: list[str]) -> str:
    """Rows of ``table`` reduced to the one greatest by ``others`` (raw text, NULL lowest) per key."""
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} "
            f"ORDER BY {desc_nulls_last(others)}) AS _rn FROM {table}) WHERE _rn = 1)")


def reduced_orders(table: str, key: list[str]) -> str:
    valid = f"(SELECT * FROM {table} WHERE {strict_time('order_purchase_timestamp')} IS NOT NULL)"
    return greatest_row(valid, key, list(ORDER_PREFERENCE))


KEPT = f"""kept AS (SELECT order_id, customer_id, order_status,
  {strict_time('order_purchase_timestamp')} AS purchase_ts,
  {strict_time('order_approved_at')} AS approved_ts,
  {strict_time('order_delivered_carrier_date')} AS carrier_ts,
  {strict_time('order_delivered_customer_date')} AS delivered_ts,
  {strict_time('order_estimated_delivery_date')} AS estimated_ts
  FROM {reduced_orders('s_orders', ['order_id'])})"""

FACT_ORDER_ITEMS = f"""fact_order_items AS (SELECT r.order_id, r._item_no AS order_item_id, r.product_id,
  r.seller_id, k.customer_id, k.purchase_ts, CAST(date_trunc('month', k.purchase_ts) AS DATE) AS purchase_month,
  {lenient_time('r.shipping_limit_date')} AS shipping_limit_date,
  {as_double('r.price')} AS price, {as_double('r.freight_value')} AS freight_value
  FROM {greatest_row(f"(SELECT *, {as_int('order_item_id')} AS _item_no FROM s_order_items)",
                     ['order_id', '_item_no'],
                     ['product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value', 'order_item_id'])} r
  JOIN kept k ON r.order_id = k.order_id)"""

_REVIEW_OTHERS = ["review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp"]

FACT_ORDERS = f"""item_totals AS (SELECT order_id, count(*) AS n_items, sum({money('price')}) AS items_price,
  sum({money('freight_value')}) AS items_freight FROM fact_order_items GROUP BY order_id),
pay_totals AS (SELECT order_id, count(*) AS n_payments, sum({money(as_double('payment_value'))}) AS payment_value
  FROM (SELECT DISTINCT * FROM s_order_payments) GROUP BY order_id),
review_totals AS (SELECT order_id, count(*) AS review_count, sum(_score) AS review_sum FROM
  (SELECT order_id, {as_int('review_score')} AS _score
   FROM {greatest_row('s_order_reviews', ['review_id', 'order_id'], _REVIEW_OTHERS)})
  WHERE _score BETWEEN 1 AND 5 GROUP BY order_id),
fact_orders AS (SELECT k.order_id, k.customer_id, lower({trimmed('k.order_status')}) AS order_status,
  k.purchase_ts, CAST(date_trunc('month', k.purchase_ts) AS DATE) AS purchase_month,
  k.delivered_ts, k.estimated_ts,
  CAST(coalesce(it.n_items, 0) AS BIGINT) AS n_items,
  CAST(coalesce(it.items_price, 0) AS DECIMAL(18,2)) AS items_price,
  CAST(coalesce(it.items_freight, 0) AS DECIMAL(18,2)) AS items_freight,
  CAST(coalesce(p.n_payments, 0) AS BIGINT) AS n_payments,
  CAST(p.payment_value AS DECIMAL(18,2)) AS payment_value,
  CAST(coalesce(r.review_count, 0) AS BIGINT) AS review_count,
  CAST(coalesce(r.review_sum, 0) AS BIGINT) AS review_sum,
  CAST(date_diff('day', CAST(k.purchase_ts AS DATE), CAST(k.delivered_ts AS DATE)) AS INTEGER) AS lead_days,
  CAST(date_diff('day', CAST(k.estimated_ts AS DATE), CAST(k.delivered_ts AS DATE)) AS INTEGER) AS delay_days,
  date_diff('day', CAST(k.estimated_ts AS DATE), CAST(k.delivered_ts AS DATE)) > 0 AS is_late
  FROM kept k LEFT JOIN item_totals it ON k.order_id = it.order_id
  LEFT JOIN pay_totals p ON k.order_id = p.order_id
  LEFT JOIN review_totals r ON k.order_id = r.order_id)"""

DIMENSIONS = f"""regions AS (SELECT state, max(region) AS region FROM state_regions GROUP BY state),
dim_customer AS (SELECT c.customer_id, c.customer_unique_id,
  {as_int('c.customer_zip_code_prefix')} AS zip_code_prefix, lower({trimmed('c.customer_city')}) AS city,
  c.customer_state AS state, g.region
  FROM {greatest_row('s_customers', ['customer_id'],
                     ['customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'])} c
  LEFT JOIN regions g ON c.customer_state = g.state),
dim_seller AS (SELECT s.seller_id, {as_int('s.seller_zip_code_prefix')} AS zip_code_prefix,
  lower({trimmed('s.seller_city')}) AS city, s.seller_state AS state, g.region
  FROM {greatest_row('s_sellers', ['seller_id'], ['seller_zip_code_prefix', 'seller_city', 'seller_state'])} s
  LEFT JOIN regions g ON s.seller_state = g.state),
names AS (SELECT {trimmed('product_category_name')} AS cat,
  max({trimmed('product_category_name_english')}) AS english
  FROM s_category_translation GROUP BY 1),
dim_product AS (SELECT p.product_id, p.product_category_name,
  coalesce(n.english, p.product_category_name, 'unknown') AS category,
  {as_int('p.product_photos_qty')} AS product_photos_qty, {as_int('p.product_weight_g')} AS product_weight_g,
  {as_int('p.product_length_cm')} AS product_length_cm, {as_int('p.product_height_cm')} AS product_height_cm,
  {as_int('p.product_width_cm')} AS product_width_cm
  FROM {greatest_row('s_products', ['product_id'],
                     ['product_category_name', 'product_name_lenght', 'product_description_lenght',
                      'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm',
                      'product_width_cm'])} p
  LEFT JOIN names n ON {trimmed('p.product_category_name')} = n.cat),
dim_calendar AS (SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
  CAST(isodow(date) AS INTEGER) AS day_of_week, CAST(date_trunc('month', date) AS DATE) AS month_start
  FROM (SELECT CAST(unnest(generate_series(min(CAST(purchase_ts AS DATE)), max(CAST(purchase_ts AS DATE)),
        INTERVAL 1 DAY)) AS DATE) AS date FROM kept))"""

ENRICHED = """items_enriched AS (SELECT i.*, c.state, c.city, c.region, coalesce(p.category, 'unknown') AS category
  FROM fact_order_items i LEFT JOIN dim_customer c ON i.customer_id = c.customer_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id),
orders_enriched AS (SELECT o.*, c.customer_unique_id, c.state, c.city, c.region
  FROM fact_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id)"""

STAR_SCHEMA_CTES = ",\n".join([_latest(), _snapshots(), KEPT, FACT_ORDER_ITEMS, FACT_ORDERS,
                               DIMENSIONS, ENRICHED])


def star_query(select: str) -> str:
    """Reference SQL: the star-schema CTEs followed by ``select``."""
    return f"WITH {STAR_SCHEMA_CTES}\n{select}"
