"""Star-schema and analytics jobs over the latest complete delivery.

Every job resolves the latest complete delivery D, reads only D's raw rows
(a pushed-down filter on ``ingestion_date``), builds the marts lazily and
returns the requested table or measure; Catalyst prunes whatever part of the
star schema a measure does not need.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import ORDER_ITEMS, STATE_REGIONS, TABLES
from marketlake.operators import approx, kpis, models
from marketlake.operators import marts as mart_ops
from marketlake.plans import delivery, ingest
from marketlake.plans.concurrency import run_all
from marketlake.plans.layout import Layout
from marketlake.session import package_digest
from marketlake.sources import lake
from marketlake.sources.tables import read_all_raw, read_table
from marketlake.functions.conform_sql import as_double, as_int, money, strict_time, trimmed
from marketlake.operators.marts_sql import greatest_row, star_query

ANALYTICS_DATABASE = "analytics"


def load_snapshot(spark: SparkSession, source_dir: str, date: dt.date | str | None = None,
                  raw: dict[str, DataFrame] | None = None) -> tuple[dt.date, mart_ops.Snapshot]:
    """Raw rows of delivery ``date`` (default: the latest complete one)."""
    raw = read_all_raw(spark, source_dir) if raw is None else raw
    resolved, _ = delivery.resolve(raw, date)
    at_date = F.col("ingestion_date") == F.lit(resolved)
    snap = mart_ops.Snapshot(
        **{c.table: raw[c.raw].where(at_date) for c in TABLES},
        state_regions=read_table(spark, source_dir, STATE_REGIONS))
    return resolved, snap


def inputs_key(spark: SparkSession, source_dir: str, date: dt.date,
               raw: dict[str, DataFrame] | None = None) -> str | None:
    """Identity of what a star schema is built from: delivery, input files and code.

    None when the inputs cannot be fingerprinted (then nothing is reused).
    """
    fingerprint = delivery.fingerprint(read_all_raw(spark, source_dir) if raw is None else raw)
    if fingerprint is None:
        return None
    regions = read_table(spark, source_dir, STATE_REGIONS).inputFiles()
    body = repr((date.isoformat(), fingerprint, sorted(regions), package_digest()))
    return hashlib.sha1(body.encode()).hexdigest()


def load_marts(spark: SparkSession, source_dir: str) -> mart_ops.SnapshotMarts:
    """The star schema of the latest complete delivery, each table planned when first used.

    When the published star schema was built from the same delivery, input
    files and code, its tables are read instead of rebuilt from raw rows.
    """
    raw = read_all_raw(spark, source_dir)
    date, snap = load_snapshot(spark, source_dir, raw=raw)
    root = Layout.for_source(spark, source_dir).analytics
    manifest = lake.current_manifest(spark, root)
    key = inputs_key(spark, source_dir, date, raw)
    published = {}
    if key is not None and manifest["meta"].get("inputs") == key:
        published = {n: spark.read.parquet(manifest["tables"][n]) for n in mart_ops.MART_NAMES
                     if n in manifest["tables"]}
    return mart_ops.SnapshotMarts(snap, published)


# ------------------------------------------------------------- star schema

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id, normalized city, the state's region."""
    return mart_ops.dim_customer(load_snapshot(spark, source_dir)[1])


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension: one row per seller id, normalized city, the state's region."""
    return mart_ops.dim_seller(load_snapshot(spark, source_dir)[1])


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: reporting category (English name, else raw, else unknown) and measures."""
    return mart_ops.dim_product(load_snapshot(spark, source_dir)[1])


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension: every day from the first to the last purchase date of kept orders."""
    return mart_ops.dim_calendar(mart_ops.kept_orders(load_snapshot(spark, source_dir)[1]))


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-grain fact: one row per item line of a kept order."""
    return mart_ops.fact_order_items(load_snapshot(spark, source_dir)[1])


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-grain fact: one row per kept order with item, payment and review totals."""
    return mart_ops.fact_orders(load_snapshot(spark, source_dir)[1])


MART_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("ingestion_date", T.DateType()),
    T.StructField("n_rows", T.LongType())])


def save_star_schema(spark: SparkSession, layout: Layout, date: dt.date, marts: mart_ops.Marts,
                     key: str | None = None) -> list[tuple[str, dt.date, int]]:
    """Write every mart as a new version, then publish all six at once.

    ``key`` identifies the inputs (see ``inputs_key``); measures reuse the
    published tables only while it still matches.

    The six writes are independent jobs and run side by side.
    """
    def save(name: str, df: DataFrame):
        def run():
            obs = Observation(f"mart_{name}")
            path = lake.write_version(df.observe(obs, F.count(F.lit(1)).alias("n")), layout.analytics, name)
            return name, path, int(obs.get.get("n", 0))
        return run
    saved = run_all(save(n, df) for n, df in marts.tables().items())
    lake.publish(spark, layout.analytics, {n: p for n, p, _ in saved}, database=ANALYTICS_DATABASE,
                 meta={"ingestion_date": date.isoformat(), "inputs": key})
    return [(n, date, rows) for n, _, rows in saved]


def publish_star_schema(spark: SparkSession, layout: Layout, date: dt.date, snap: mart_ops.Snapshot,
                        key: str | None = None) -> list[tuple[str, dt.date, int]]:
    """Build the six marts of a snapshot and publish them (see ``save_star_schema``)."""
    kept = mart_ops.kept_orders(snap).checkpoint(eager=True)
    items = mart_ops.fact_order_items(snap, kept).checkpoint(eager=True)
    marts = mart_ops.Marts(
        dim_customer=mart_ops.dim_customer(snap), dim_seller=mart_ops.dim_seller(snap),
        dim_product=mart_ops.dim_product(snap), dim_calendar=mart_ops.dim_calendar(kept),
        fact_order_items=items, fact_orders=mart_ops.fact_orders(snap, kept, items))
    return save_star_schema(spark, layout, date, marts, key)


def build_star_schema(spark: SparkSession, source_dir: str, date: dt.date | None = None) -> DataFrame:
    """Build and publish the four dimensions and two facts; report their row counts.

    ``date`` defaults to the latest complete delivery.
    """
    layout = Layout.for_source(spark, source_dir)
    date, snap = load_snapshot(spark, source_dir, date)
    rows = publish_star_schema(spark, layout, date, snap, inputs_key(spark, source_dir, date))
    return spark.createDataFrame(rows, MART_REPORT)


def read_published_marts(spark: SparkSession, analytics_root: str) -> mart_ops.Marts:
    """The published star schema, for measures that should not rebuild it."""
    names = ["dim_customer", "dim_seller", "dim_product", "dim_calendar",
             "fact_order_items", "fact_orders"]
    return mart_ops.Marts(**{n: lake.read_current(spark, analytics_root, n) for n in names})


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, staging and marts for the latest complete delivery in one run.

    Finished bronze dates are skipped on a rerun; staging and marts are
    rewritten as new versions and switched atomically, so a stop at any point
    leaves the previous outputs readable and a rerun ends in the same state.
    """
    layout = Layout.for_source(spark, source_dir)
    raw = read_all_raw(spark, source_dir)
    date, _ = delivery.resolve(raw)
    def bronze(contract):
        def run():
            ingest.ensure_bronze(spark, source_dir, layout, contract, date)
            return ("bronze", contract.table,
                    ingest.bronze_ops.read_bronze(spark, layout.bronze, contract, date).count())
        return run
    rows = run_all(bronze(c) for c in TABLES)
    _, versions = ingest.stage_tables(spark, source_dir, TABLES, date)
    rows += [("staging", v.table, v.rows_loaded) for v in versions]
    star = build_star_schema(spark, source_dir, date).collect()
    rows += [("mart", r["table_name"], r["n_rows"]) for r in star]
    schema = T.StructType([T.StructField("stage", T.StringType()),
                           T.StructField("table_name", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- measures

def kpi_gmv_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMV and order count by purchase month, customer state and category."""
    return kpis.kpi_gmv_orders(load_marts(spark, source_dir))


def kpi_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery lead days by customer state and city, each delivered order once."""
    return kpis.kpi_lead_time(load_marts(spark, source_dir))


def kpi_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after the estimated date, by customer state."""
    return kpis.kpi_late_rate(load_marts(spark, source_dir))


def kpi_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score by category, each order counted once per category it holds."""
    return kpis.kpi_review_score(load_marts(spark, source_dir))


def kpi_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean item freight by customer region and product category, exact totals to the cent."""
    return kpis.kpi_freight(load_marts(spark, source_dir))


def kpi_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, value and share of all value by payment type and installments."""
    return kpis.payment_mix(load_snapshot(spark, source_dir)[1].order_payments)


def installments_by_value_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean card installments and share of single payments by payment value band."""
    return kpis.installments_by_value_band(load_snapshot(spark, source_dir)[1].order_payments)


def most_delayed_regions(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k regions whose late orders are the most late on average."""
    return kpis.most_delayed_regions(load_marts(spark, source_dir), k)


def revenue_vs_satisfaction(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Categories in the top k by GMV or in the bottom k by mean review score."""
    return kpis.revenue_vs_satisfaction(load_marts(spark, source_dir), k)


def review_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per freight and lead-time band, and each driver's correlation with it."""
    return kpis.review_drivers(load_marts(spark, source_dir))


def performance_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly GMV and orders by state, city and category with subtotals and the previous month."""
    return kpis.performance_over_time(load_marts(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, items, GMV, lead time, late rate and review score."""
    return kpis.seller_scorecard(load_marts(spark, source_dir))


def category_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: orders, items, GMV, freight, late rate and review score."""
    return kpis.category_scorecard(load_marts(spark, source_dir))


def customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buyers with two or more kept orders, by the state of their latest order."""
    return kpis.customer_repeat_rate(load_marts(spark, source_dir))


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of what buyers pay for items, per category."""
    return kpis.freight_share_by_category(load_marts(spark, source_dir))


def late_rate_by_month_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery rate by purchase month and customer region."""
    return kpis.late_rate_by_month_region(load_marts(spark, source_dir))


def top_products_by_gmv(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k products with the highest GMV in each category."""
    return kpis.top_products_by_gmv(load_marts(spark, source_dir), k)


def seller_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sellers ranked by GMV with cumulative GMV and share of the total."""
    return kpis.seller_concentration(load_marts(spark, source_dir))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept orders by purchase month and normalized status, with each status's share."""
    return kpis.order_status_funnel(mart_ops.kept_orders(load_snapshot(spark, source_dir)[1]))


def cross_state_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller-state to customer-state flows: items, orders, lead time and late rate."""
    return kpis.cross_state_shipments(load_marts(spark, source_dir))


def delivery_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours spent in approval, seller handling and carrier transit, by customer state."""
    m = load_marts(spark, source_dir)
    return kpis.delivery_stage_times(m.kept, m.dim_customer)


def review_answer_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review score: reviews, how many were answered, and mean hours to answer."""
    return kpis.review_answer_time(load_snapshot(spark, source_dir)[1].order_reviews)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do or do not add up to items plus freight, by purchase month."""
    return kpis.payment_reconciliation(load_marts(spark, source_dir))


# ---------------------------------------------------- sketches and models

def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per purchase month and state, estimated with HyperLogLog++."""
    return approx.approx_distinct_buyers(load_marts(spark, source_dir))


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of lead days per state, from quantile summaries."""
    return approx.approx_lead_time_quantiles(load_marts(spark, source_dir))


def approx_top_sellers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top sellers by item lines over every delivery's raw items, in one sketch pass."""
    return approx.approx_top_sellers(read_table(spark, source_dir, ORDER_ITEMS.raw), k)


def review_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a low review per delivered, reviewed order; the fitted model is saved."""
    layout = Layout.for_source(spark, source_dir)
    return models.review_score_model(load_marts(spark, source_dir), layout.model("review_score"))


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of late delivery from facts known at purchase; the fitted model is saved."""
    layout = Layout.for_source(spark, source_dir)
    return models.late_delivery_model(load_marts(spark, source_dir), layout.model("late_delivery"))


# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the delivered tables registered as views, what
# the job of the same name returns.  Tests run both and compare.


_GMV = "CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2))"

DIM_CUSTOMER_SQL = star_query("SELECT * FROM dim_customer")
DIM_SELLER_SQL = star_query("SELECT * FROM dim_seller")
DIM_PRODUCT_SQL = star_query("SELECT * FROM dim_product")
DIM_CALENDAR_SQL = star_query("SELECT * FROM dim_calendar")
FACT_ORDER_ITEMS_SQL = star_query("SELECT * FROM fact_order_items")
FACT_ORDERS_SQL = star_query("SELECT * FROM fact_orders")

BUILD_STAR_SCHEMA_SQL = star_query(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT d FROM latest) AS ingestion_date, count(*) AS n_rows FROM {t}"
    for t in ("dim_customer", "dim_seller", "dim_product", "dim_calendar", "fact_order_items",
              "fact_orders")))

KPI_GMV_ORDERS_SQL = star_query(f"""SELECT purchase_month, state, category, {_GMV} AS gmv,
  count(DISTINCT order_id) AS n_orders FROM items_enriched GROUP BY purchase_month, state, category""")

KPI_LEAD_TIME_SQL = star_query("""SELECT state, city, count(*) AS n_orders,
  CAST(avg(lead_days) AS DOUBLE) AS avg_lead_days
  FROM orders_enriched WHERE lead_days IS NOT NULL GROUP BY state, city""")

KPI_LATE_RATE_SQL = star_query("""SELECT state, count(*) AS n_delivered,
  count(*) FILTER (WHERE delay_days > 0) AS n_late,
  count(*) FILTER (WHERE delay_days > 0) / count(*) AS late_rate
  FROM orders_enriched WHERE delay_days IS NOT NULL GROUP BY state""")

LATE_RATE_BY_MONTH_REGION_SQL = star_query("""SELECT purchase_month, region, count(*) AS n_delivered,
  count(*) FILTER (WHERE delay_days > 0) AS n_late,
  count(*) FILTER (WHERE delay_days > 0) / count(*) AS late_rate
  FROM orders_enriched WHERE delay_days IS NOT NULL GROUP BY purchase_month, region""")

_CATEGORY_SCORES = """cat_pairs AS (SELECT DISTINCT order_id, category FROM items_enriched),
cat_scores AS (SELECT p.category, count(*) AS n_orders, CAST(coalesce(sum(o.review_count), 0) AS BIGINT) AS n_reviews,
  sum(o.review_sum) / nullif(sum(o.review_count), 0) AS avg_score
  FROM cat_pairs p LEFT JOIN fact_orders o ON p.order_id = o.order_id GROUP BY p.category)"""

KPI_REVIEW_SCORE_SQL = star_query(f"SELECT * FROM (WITH {_CATEGORY_SCORES} SELECT * FROM cat_scores)")

KPI_FREIGHT_SQL = star_query("""SELECT region, category, count(*) AS n_items,
  CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_freight,
  CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_freight
  FROM items_enriched WHERE freight_value IS NOT NULL GROUP BY region, category""")

KPI_PAYMENT_MIX_SQL = star_query(f"""SELECT *, CAST(total_value AS DOUBLE)
  / nullif(CAST(sum(total_value) OVER () AS DOUBLE), 0) AS value_share FROM (
  SELECT payment_type, {as_int('payment_installments')} AS installments, count(*) AS n_payments,
  CAST(coalesce(sum({money(as_double('payment_value'))}), 0) AS DECIMAL(18,2)) AS total_value
  FROM (SELECT DISTINCT * FROM s_order_payments) GROUP BY 1, 2)""")

INSTALLMENTS_BY_VALUE_BAND_SQL = star_query(f"""SELECT band, count(*) AS n_payments,
  CAST(avg(n) AS DOUBLE) AS avg_installments, count(*) FILTER (WHERE n <= 1) / count(*) AS share_single
  FROM (SELECT n, CASE WHEN v < 0 THEN NULL WHEN v < 50 THEN '0-50' WHEN v < 100 THEN '50-100'
        WHEN v < 200 THEN '100-200' WHEN v < 500 THEN '200-500' ELSE '500+' END AS band
        FROM (SELECT {as_double('payment_value')} AS v, {as_int('payment_installments')} AS n
              FROM (SELECT DISTINCT * FROM s_order_payments) WHERE payment_type = 'credit_card')
        WHERE v IS NOT NULL AND n IS NOT NULL)
  WHERE band IS NOT NULL GROUP BY band""")

MOST_DELAYED_REGIONS_SQL = star_query("""SELECT * FROM (SELECT region, count(*) AS n_late,
  CAST(avg(delay_days) AS DOUBLE) AS avg_delay_days,
  CAST(row_number() OVER (ORDER BY avg(delay_days) DESC, region) AS INTEGER) AS rank
  FROM orders_enriched WHERE is_late AND region IS NOT NULL GROUP BY region) WHERE rank <= 5""")

REVENUE_VS_SATISFACTION_SQL = star_query(f"""SELECT * FROM (WITH {_CATEGORY_SCORES},
  cat_gmv AS (SELECT category, {_GMV} AS gmv FROM items_enriched GROUP BY category),
  both_ AS (SELECT g.category, g.gmv, s.avg_score FROM cat_gmv g LEFT JOIN cat_scores s ON g.category = s.category),
  ranked AS (SELECT category, gmv, avg_score,
    CAST(row_number() OVER (ORDER BY gmv DESC, category) AS INTEGER) AS gmv_rank,
    CAST(CASE WHEN avg_score IS NOT NULL THEN row_number() OVER (ORDER BY avg_score IS NULL, avg_score, category)
         END AS INTEGER) AS score_rank FROM both_)
  SELECT * FROM ranked WHERE gmv_rank <= 10 OR score_rank <= 10)""")

REVIEW_DRIVERS_SQL = star_query("""SELECT * FROM (WITH reviewed AS (
    SELECT *, review_sum / review_count AS score FROM fact_orders WHERE review_count > 0),
  long_ AS (SELECT 'freight' AS driver, CAST(items_freight AS DOUBLE) AS value,
      CAST(least(floor(items_freight / 10), 10) AS INTEGER) AS band, score, review_sum, review_count FROM reviewed
    UNION ALL SELECT 'lead_days', CAST(lead_days AS DOUBLE), CAST(least(floor(lead_days / 5), 8) AS INTEGER),
      score, review_sum, review_count FROM reviewed WHERE lead_days IS NOT NULL),
  bands AS (SELECT driver, band, count(*) AS n_orders, sum(review_sum) / sum(review_count) AS avg_score
    FROM long_ GROUP BY driver, band),
  corrs AS (SELECT driver, round(CASE WHEN stddev_samp(value) > 0 AND stddev_samp(score) > 0
    THEN covar_samp(value, score) / (stddev_samp(value) * stddev_samp(score)) END, 6) AS corr
    FROM long_ GROUP BY driver)
  SELECT b.*, c.corr FROM bands b LEFT JOIN corrs c ON b.driver = c.driver)""")

PERFORMANCE_OVER_TIME_SQL = star_query(f"""SELECT * FROM (WITH g AS (
    SELECT purchase_month, state, city, category, {_GMV} AS gmv, count(DISTINCT order_id) AS n_orders,
      grouping(purchase_month, state, city, category) AS gid
    FROM items_enriched
    GROUP BY GROUPING SETS ((purchase_month, state, city, category), (purchase_month, state), (purchase_month))),
  l AS (SELECT CASE gid WHEN 0 THEN 'detail' WHEN 3 THEN 'state' ELSE 'all' END AS level, *,
      year(purchase_month) * 12 + month(purchase_month) AS m FROM g)
  SELECT a.level, a.purchase_month, a.state, a.city, a.category, a.gmv, a.n_orders, b.gmv AS prev_gmv,
    CAST(a.gmv - b.gmv AS DECIMAL(18,2)) AS gmv_change
  FROM l a LEFT JOIN l b ON a.level = b.level AND a.state IS NOT DISTINCT FROM b.state
    AND a.city IS NOT DISTINCT FROM b.city AND a.category IS NOT DISTINCT FROM b.category AND b.m = a.m - 1)""")


def _order_group_sql(items: str, keys: list[str], measures: str) -> str:
    k = ", ".join(keys)
    return f"""SELECT * FROM (WITH gi AS ({items}),
  pairs AS (SELECT order_id, {k}, count(*) AS _items, sum(CAST(price AS DECIMAL(18,2))) AS _gmv,
      sum(freight_value) AS _freight, count(freight_value) AS _n_freight FROM gi GROUP BY order_id, {k})
  SELECT {measures} FROM pairs p LEFT JOIN fact_orders o ON p.order_id = o.order_id GROUP BY {k})"""


_MEASURES = {
    "n_orders": "count(*) AS n_orders",
    "n_items": "CAST(sum(_items) AS BIGINT) AS n_items",
    "gmv": "CAST(coalesce(sum(_gmv), 0) AS DECIMAL(18,2)) AS gmv",
    "avg_lead_days": "CAST(avg(o.lead_days) AS DOUBLE) AS avg_lead_days",
    "late_rate": "count(*) FILTER (WHERE o.delay_days > 0) / nullif(count(o.delay_days), 0) AS late_rate",
    "avg_score": "sum(o.review_sum) / nullif(sum(o.review_count), 0) AS avg_score",
    "avg_freight": "sum(_freight) / nullif(sum(_n_freight), 0) AS avg_freight",
}


def _measures(*names: str) -> str:
    return ", ".join(_MEASURES[n] for n in names)


SELLER_SCORECARD_SQL = star_query(_order_group_sql(
    "SELECT i.*, s.state AS seller_state FROM fact_order_items i LEFT JOIN dim_seller s ON i.seller_id = s.seller_id",
    ["seller_id", "seller_state"],
    "seller_id, seller_state, " + _measures("n_orders", "n_items", "gmv", "avg_lead_days", "late_rate",
                                            "avg_score")))

CATEGORY_SCORECARD_SQL = star_query(_order_group_sql(
    "SELECT * FROM items_enriched", ["category"],
    "category, " + _measures("n_orders", "n_items", "gmv", "avg_freight", "late_rate", "avg_score")))

CROSS_STATE_SHIPMENTS_SQL = star_query(_order_group_sql(
    """SELECT i.*, s.state AS seller_state, c.state AS customer_state FROM fact_order_items i
       LEFT JOIN dim_seller s ON i.seller_id = s.seller_id LEFT JOIN dim_customer c ON i.customer_id = c.customer_id""",
    ["seller_state", "customer_state"],
    "seller_state, customer_state, " + _measures("n_items", "n_orders", "avg_lead_days", "late_rate")))

CUSTOMER_REPEAT_RATE_SQL = star_query("""SELECT * FROM (WITH o AS (
    SELECT f.order_id, f.purchase_ts, c.customer_unique_id, c.state
    FROM fact_orders f JOIN dim_customer c ON f.customer_id = c.customer_id),
  b AS (SELECT customer_unique_id, count(DISTINCT order_id) OVER (PARTITION BY customer_unique_id) AS n, state
    FROM o QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts DESC, order_id DESC) = 1)
  SELECT state, count(*) AS n_buyers, count(*) FILTER (WHERE n >= 2) AS n_repeat,
    count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate FROM b GROUP BY state)""")

FREIGHT_SHARE_BY_CATEGORY_SQL = star_query("""SELECT category, count(*) AS n_items,
  CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price,
  CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_freight,
  CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE)
    / nullif(CAST(sum(CAST(price AS DECIMAL(18,2))) + sum(CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE), 0)
    AS freight_share
  FROM items_enriched WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY category""")

TOP_PRODUCTS_BY_GMV_SQL = star_query(f"""SELECT category, CAST(rank AS INTEGER) AS rank, product_id, gmv, n_items
  FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY gmv DESC, product_id) AS rank
        FROM (SELECT category, product_id, {_GMV} AS gmv, count(*) AS n_items
              FROM items_enriched GROUP BY category, product_id)) WHERE rank <= 3""")

SELLER_CONCENTRATION_SQL = star_query(f"""SELECT row_number() OVER w AS rank, seller_id, gmv,
  CAST(sum(gmv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cum_gmv,
  CAST(sum(gmv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    / nullif(CAST(sum(gmv) OVER () AS DOUBLE), 0) AS cum_share
  FROM (SELECT seller_id, {_GMV} AS gmv FROM fact_order_items GROUP BY seller_id)
  WINDOW w AS (ORDER BY gmv DESC, seller_id)""")

ORDER_STATUS_FUNNEL_SQL = star_query(f"""SELECT purchase_month, order_status, n_orders,
  n_orders / sum(n_orders) OVER (PARTITION BY purchase_month) AS share
  FROM (SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS purchase_month,
        lower({trimmed('order_status')}) AS order_status, count(*) AS n_orders FROM kept GROUP BY 1, 2)""")

_KEPT_ROWS = f" WHERE {strict_time('order_purchase_timestamp')} IS NOT NULL"


def _stage_counts(stage: str) -> list[str]:
    return [f"SELECT '{stage}' AS stage, '{c.table}' AS table_name, count(*) AS n_rows FROM s_{c.table}"
            + (_KEPT_ROWS if c.table == "orders" else "") for c in TABLES]


NIGHTLY_REFRESH_SQL = star_query(" UNION ALL ".join(
    _stage_counts("bronze") + _stage_counts("staging")
    + [f"SELECT 'mart', '{t}', count(*) FROM {t}"
       for t in ("dim_customer", "dim_seller", "dim_product", "dim_calendar", "fact_order_items",
                 "fact_orders")]))

PAYMENT_RECONCILIATION_SQL = star_query("""SELECT purchase_month, count(*) AS n_orders,
  count(*) FILTER (WHERE payment_value IS NOT NULL AND payment_value = CAST(items_price + items_freight AS DECIMAL(18,2)))
    AS n_matched,
  count(*) FILTER (WHERE payment_value IS NOT NULL AND payment_value <> CAST(items_price + items_freight AS DECIMAL(18,2)))
    AS n_mismatched,
  count(*) FILTER (WHERE payment_value IS NULL) AS n_unpaid,
  CAST(sum(CAST(items_price + items_freight AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS billed,
  CAST(coalesce(sum(payment_value), 0) AS DECIMAL(18,2)) AS paid,
  count(*) FILTER (WHERE payment_value IS NOT NULL AND payment_value = CAST(items_price + items_freight AS DECIMAL(18,2)))
    / count(*) AS match_rate
  FROM fact_orders GROUP BY purchase_month""")

DELIVERY_STAGE_TIMES_SQL = star_query("""SELECT c.state, count(*) AS n_orders,
  avg(date_diff('second', k.purchase_ts, k.approved_ts) / 3600.0) AS avg_approval_hours,
  avg(date_diff('second', k.approved_ts, k.carrier_ts) / 3600.0) AS avg_handling_hours,
  avg(date_diff('second', k.carrier_ts, k.delivered_ts) / 3600.0) AS avg_transit_hours,
  avg(date_diff('second', k.purchase_ts, k.delivered_ts) / 3600.0) AS avg_total_hours,
  count(*) FILTER (WHERE k.approved_ts < k.purchase_ts OR k.carrier_ts < k.approved_ts
                   OR k.delivered_ts < k.carrier_ts) AS n_out_of_order
  FROM kept k LEFT JOIN dim_customer c ON k.customer_id = c.customer_id
  WHERE k.purchase_ts IS NOT NULL AND k.approved_ts IS NOT NULL AND k.carrier_ts IS NOT NULL
    AND k.delivered_ts IS NOT NULL
  GROUP BY c.state""")

REVIEW_ANSWER_TIME_SQL = star_query(f"""SELECT review_score, count(*) AS n_reviews,
  count(*) FILTER (WHERE c IS NOT NULL AND a IS NOT NULL) AS n_answered,
  avg(CASE WHEN c IS NOT NULL AND a IS NOT NULL AND a >= c THEN date_diff('second', c, a) / 3600.0 END)
    AS avg_answer_hours,
  count(*) FILTER (WHERE c IS NOT NULL AND a IS NOT NULL AND a < c) AS n_answered_before_created
  FROM (SELECT {as_int('review_score')} AS review_score, {strict_time('review_creation_date')} AS c,
        {strict_time('review_answer_timestamp')} AS a
        FROM {greatest_row('s_order_reviews', ['review_id', 'order_id'],
                           ['review_score', 'review_comment_title', 'review_comment_message',
                            'review_creation_date', 'review_answer_timestamp'])})
  GROUP BY review_score""")
