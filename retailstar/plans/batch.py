"""The daily batch: one run date's landed feeds to processed tables.

For run date D the batch keeps only D's rows (a Parquet filter on
``ingest_date``, or the landing folder of D), removes repeats per key, joins
items to D's orders, and replaces the processed ``dim_customer``,
``dim_product`` and ``dt``-partitioned ``fact_order_items``.

The builders take DataFrames, so the same code runs on the feed tables, on
landed JSON Lines (``sources.landing``) or on anything else with the feed
fields; missing fields are allowed, as in partial test records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.dedup import first_per_key
from retailstar.operators.fact import PURCHASE_TIME_SQL, run_date_fact
from retailstar.schemas import CUSTOMERS, PRODUCTS, FeedSpec
from retailstar.session import scratch_path
from retailstar.sources import processed, tables


def default_run_date(spark: SparkSession, root: str) -> dt.date:
    """The newest run date landed in any feed: the batch a daily run would
    process when no date is given."""
    return tables.run_dates(spark, root).agg(F.max("ingest_date")).first()[0]


def _dimension(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per key of one run date's feed rows; the survivor is the first
    sorted on the other columns in feed order, NULLs last."""
    fields = [c for c in spec.field_names if c in feed.columns]
    extra = [c for c in ("landed_at",) if c in feed.columns]
    deduped = first_per_key(feed.select(*fields, *extra), [spec.key])
    return deduped.select(*fields)


def dim_customer_of(customers: DataFrame) -> DataFrame:
    """Customer dimension of one run date's customer rows."""
    return _dimension(customers, CUSTOMERS)


def dim_product_of(products: DataFrame) -> DataFrame:
    """Product dimension of one run date's product rows."""
    return _dimension(products, PRODUCTS)


def fact_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order-line fact of one run date's order and item rows (both carrying
    their ``ingest_date``), with ``dt``."""
    return run_date_fact(orders, items)


def _resolve(spark, root, run_date, out, name):
    day = run_date if run_date is not None else default_run_date(spark, root)
    target = out if out is not None else scratch_path(spark, name)
    return day, target


def build_dim_customer(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Build and write the processed customer dimension of run date D (default:
    newest), replacing the previous one; returns the table as written."""
    day, target = _resolve(spark, root, run_date, out, "processed")
    path = f"{target}/dim_customer"
    processed.write_table(dim_customer_of(tables.customers(spark, root, run_date=day)), path)
    return processed.read_table(spark, path)


def build_dim_product(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Build and write the processed product dimension of run date D."""
    day, target = _resolve(spark, root, run_date, out, "processed")
    path = f"{target}/dim_product"
    processed.write_table(dim_product_of(tables.products(spark, root, run_date=day)), path)
    return processed.read_table(spark, path)


def build_fact_order_items(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Build and write run date D's order-line fact, partitioned by order
    date, replacing all earlier partitions."""
    day, target = _resolve(spark, root, run_date, out, "processed")
    path = f"{target}/fact_order_items"
    fact = fact_of(tables.orders(spark, root, run_date=day), tables.order_items(spark, root, run_date=day))
    processed.write_partitioned(fact, path)
    return processed.read_fact(spark, path)


def run_batch(spark: SparkSession, customers: DataFrame, products: DataFrame, orders: DataFrame,
              items: DataFrame, out: str) -> DataFrame:
    """Build and write all three processed tables of one run date from its
    feed rows; returns (table_name, row_count) of what was written."""
    paths = processed.write_batch(spark, out, dim_customer_of(customers), dim_product_of(products),
                                  fact_of(orders, items))
    written = {
        "dim_customer": processed.read_table(spark, paths["dim_customer"]),
        "dim_product": processed.read_table(spark, paths["dim_product"]),
        "fact_order_items": processed.read_fact(spark, paths["fact_order_items"]),
    }
    # A global count always yields one row, also for an empty table.
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in written.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def run_daily_batch(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Run one run date end to end from the feed tables under ``root``:
    write both dimensions and the fact, and report their row counts."""
    day, target = _resolve(spark, root, run_date, out, "processed")
    return run_batch(spark,
                     tables.customers(spark, root, run_date=day),
                     tables.products(spark, root, run_date=day),
                     tables.orders(spark, root, run_date=day),
                     tables.order_items(spark, root, run_date=day),
                     target)


# Reference SQL (DuckDB) for the batch of the newest run date.
RUN_DATE_SQL = """
d AS (SELECT max(ingest_date) AS d FROM (
  SELECT ingest_date FROM customer_feed UNION ALL SELECT ingest_date FROM product_feed
  UNION ALL SELECT ingest_date FROM order_feed UNION ALL SELECT ingest_date FROM order_item_feed))"""

BUILD_DIM_CUSTOMER_SQL = "WITH " + RUN_DATE_SQL + """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM customer_feed WHERE ingest_date = (SELECT d FROM d)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST,
  customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST,
  landed_at NULLS LAST) = 1"""

BUILD_DIM_PRODUCT_SQL = "WITH " + RUN_DATE_SQL + """
SELECT product_id, product_category_name, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm
FROM product_feed WHERE ingest_date = (SELECT d FROM d)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_category_name NULLS LAST,
  product_weight_g NULLS LAST, product_length_cm NULLS LAST, product_height_cm NULLS LAST,
  product_width_cm NULLS LAST, landed_at NULLS LAST) = 1"""

RUN_DATE_FACT_SQL = RUN_DATE_SQL + """,
o AS (
  SELECT * FROM order_feed WHERE ingest_date = (SELECT d FROM d)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id NULLS LAST,
    order_status NULLS LAST, order_purchase_timestamp NULLS LAST, landed_at NULLS LAST) = 1),
i AS (
  SELECT * FROM order_item_feed WHERE ingest_date = (SELECT d FROM d)
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_id NULLS LAST,
    product_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST, freight_value NULLS LAST,
    landed_at NULLS LAST) = 1),
j AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, i.seller_id,
         """ + PURCHASE_TIME_SQL.format(t="o.order_purchase_timestamp") + """ AS order_purchase_timestamp,
         i.price, i.freight_value, o.order_status
  FROM i JOIN o ON i.order_id = o.order_id)"""

BUILD_FACT_ORDER_ITEMS_SQL = "WITH " + RUN_DATE_FACT_SQL + """
SELECT order_item_id, order_id, customer_id, product_id, seller_id, order_purchase_timestamp,
       CAST(order_purchase_timestamp AS DATE) AS order_date_id, price, freight_value, order_status,
       strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m-%d') AS dt
FROM j"""

RUN_DAILY_BATCH_SQL = "WITH " + RUN_DATE_FACT_SQL + """
SELECT 'dim_customer' AS table_name,
       count(DISTINCT customer_id) + CAST(coalesce(bool_or(customer_id IS NULL), false) AS BIGINT) AS row_count
FROM customer_feed WHERE ingest_date = (SELECT d FROM d)
UNION ALL
SELECT 'dim_product', count(DISTINCT product_id) + CAST(coalesce(bool_or(product_id IS NULL), false) AS BIGINT)
FROM product_feed WHERE ingest_date = (SELECT d FROM d)
UNION ALL
SELECT 'fact_order_items', count(*) FROM j"""
