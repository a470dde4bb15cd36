"""Jobs that answer further business questions, and the set of tables behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import GEOLOCATION, ORDERS
from marketlake.functions.conform_sql import as_double, as_int, strict_time, trimmed
from marketlake.operators import kpis, questions
from marketlake.operators.bronze import conformed
from marketlake.operators.marts_sql import greatest_row, star_query
from marketlake.plans import analytics, changes
from marketlake.plans.concurrency import run_all
from marketlake.plans.layout import Layout
from marketlake.sources import lake
from marketlake.sources.tables import read_raw

DASHBOARD = {
    "kpi_gmv_orders": kpis.kpi_gmv_orders, "kpi_lead_time": kpis.kpi_lead_time, "kpi_late_rate": kpis.kpi_late_rate,
    "kpi_review_score": kpis.kpi_review_score, "kpi_freight": kpis.kpi_freight,
    "kpi_payment_mix": lambda m: kpis.payment_mix(m.snapshot.order_payments),
    "most_delayed_regions": kpis.most_delayed_regions, "revenue_vs_satisfaction": kpis.revenue_vs_satisfaction,
    "review_drivers": kpis.review_drivers, "performance_over_time": kpis.performance_over_time,
}


def overdue_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders still open after their promised date, as of the newest delivery."""
    raw = read_raw(spark, source_dir, ORDERS)
    return questions.overdue_open_orders(raw, raw.agg(F.max("ingestion_date")).first()[0])


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of buyers who order again, by month of first order and months since."""
    return questions.customer_retention_cohorts(analytics.load_marts(spark, source_dir))


def delivery_distance_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time and late rate by distance between seller and customer."""
    date, _ = analytics.load_snapshot(spark, source_dir)
    geolocation = conformed(read_raw(spark, source_dir, GEOLOCATION, date), GEOLOCATION)
    return questions.delivery_distance_effect(analytics.load_marts(spark, source_dir), geolocation)


def low_review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of review comments and how strongly each marks a poor review."""
    return questions.low_review_words(analytics.load_snapshot(spark, source_dir)[1].order_reviews)


def publish_kpi_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ten dashboard tables from one star schema and publish them together."""
    marts = analytics.load_marts(spark, source_dir)
    if not marts.published:
        analytics.build_star_schema(spark, source_dir)
        marts = analytics.load_marts(spark, source_dir)
    date, _ = analytics.load_snapshot(spark, source_dir)
    root = f"{Layout.for_source(spark, source_dir).base}/warehouse/dashboard"

    def save(name: str, df: DataFrame):
        def run():
            seen = Observation(f"dashboard_{name}")
            path = lake.write_version(df.observe(seen, F.count(F.lit(1)).alias("n")), root, name)
            return name, path, int(seen.get.get("n", 0))
        return run
    saved = run_all(save(name, measure(marts)) for name, measure in DASHBOARD.items())
    lake.publish(spark, root, {name: path for name, path, _ in saved}, meta={"ingestion_date": date.isoformat()})
    return spark.createDataFrame([(name, date, n) for name, _, n in saved], analytics.MART_REPORT)


# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the delivered tables registered as views, what
# the job of the same name returns.  Tests run both and compare.


OVERDUE_OPEN_ORDERS_SQL = f"""SELECT order_id, order_status, estimated_date,
  CAST(date_diff('day', estimated_date, d) AS INTEGER) AS days_overdue, with_carrier
  FROM (SELECT order_id, lower({trimmed('order_status')}) AS order_status, order_delivered_customer_date AS arrived,
          CAST(order_estimated_delivery_date AS DATE) AS estimated_date,
          order_delivered_carrier_date IS NOT NULL AS with_carrier, (SELECT max(ingestion_date) FROM raw_orders) AS d
        FROM ({changes.ORDERS_INCREMENTAL_UPSERT_SQL}))
  WHERE arrived IS NULL AND estimated_date < d
    AND (order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable'))"""

CUSTOMER_RETENTION_COHORTS_SQL = star_query("""SELECT * FROM (WITH o AS (
    SELECT customer_unique_id AS b, purchase_month AS p, min(purchase_month) OVER (PARTITION BY customer_unique_id) AS c
    FROM orders_enriched WHERE customer_unique_id IS NOT NULL),
  sizes AS (SELECT c, count(DISTINCT b) AS n FROM o GROUP BY c)
  SELECT o.c AS cohort_month, CAST(date_diff('month', o.c, o.p) AS INTEGER) AS months_since, any_value(s.n) AS cohort_size,
    count(DISTINCT b) AS n_active, count(DISTINCT b) / any_value(s.n) AS retention_rate
  FROM o JOIN sizes s ON o.c = s.c GROUP BY o.c, o.p)""")

DELIVERY_DISTANCE_EFFECT_SQL = star_query(f"""SELECT * FROM (WITH places AS (
    SELECT zip, state, avg(lat) AS lat, avg(lng) AS lng FROM (
      SELECT DISTINCT {as_int('geolocation_zip_code_prefix')} AS zip, geolocation_state AS state,
        {as_double('geolocation_lat')} AS lat, {as_double('geolocation_lng')} AS lng
      FROM raw_geolocation WHERE ingestion_date = (SELECT d FROM latest))
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 GROUP BY zip, state),
  shipments AS (SELECT o.lead_days, o.delay_days, 6371 * acos(least(1, greatest(-1,
      sin(radians(a.lat)) * sin(radians(b.lat)) + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng))
    ))) AS km
    FROM (SELECT DISTINCT order_id, seller_id FROM fact_order_items) i JOIN fact_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_customer c ON o.customer_id = c.customer_id LEFT JOIN dim_seller s ON i.seller_id = s.seller_id
    LEFT JOIN places a ON a.zip = c.zip_code_prefix AND a.state = c.state
    LEFT JOIN places b ON b.zip = s.zip_code_prefix AND b.state = s.state WHERE o.delay_days IS NOT NULL)
  SELECT CAST(CASE WHEN km >= 2000 THEN 2000 WHEN km >= 1000 THEN 1000 WHEN km >= 500 THEN 500 WHEN km >= 100 THEN 100
      WHEN km >= 0 THEN 0 END AS INTEGER) AS distance_from_km, count(*) AS n_shipments, avg(km) AS avg_distance_km,
    avg(lead_days) AS avg_lead_days, count(*) FILTER (WHERE delay_days > 0) / count(*) AS late_rate
  FROM shipments GROUP BY 1)""")

LOW_REVIEW_WORDS_SQL = star_query(f"""SELECT * FROM (WITH r AS (
    SELECT {as_int('review_score')} AS score, list_distinct(list_transform(
      regexp_extract_all(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''), '\\p{{L}}+'),
      lambda x: lower(x))) AS words
    FROM {greatest_row('s_order_reviews', ['review_id', 'order_id'],
                       ['review_score', 'review_comment_title', 'review_comment_message'])}),
  scored AS (SELECT * FROM r WHERE score BETWEEN 1 AND 5 AND len(words) > 0)
  SELECT word, count(*) AS n_reviews, count(*) FILTER (WHERE score <= 2) AS n_low,
    count(*) FILTER (WHERE score <= 2) / count(*)
      / nullif((SELECT count(*) FILTER (WHERE score <= 2) / count(*) FROM scored), 0) AS low_lift
  FROM (SELECT score, unnest(words) AS word FROM scored) GROUP BY word)""")

PUBLISH_KPI_TABLES_SQL = star_query(" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT d FROM latest) AS ingestion_date, "
    f"(SELECT count(*) FROM ({getattr(analytics, name.upper() + '_SQL')})) AS n_rows" for name in DASHBOARD))
