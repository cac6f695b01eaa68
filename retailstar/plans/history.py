"""Current state and change history of customers, products and orders.

"Latest" keeps, per id, the row of its newest run date (ties: the first
sorted on the other feed columns), computed as one partial aggregate per id.
Histories first reduce each id to one row per run date, so the windows that
walk an id's run dates hold at most one row per run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions import parse_purchase_time, status_key
from retailstar.operators import enrich
from retailstar.operators.dedup import first_per_key, latest_per_key
from retailstar.operators.fact import FIRST_LOADED_LINES_SQL, PURCHASE_TIME_SQL
from retailstar.plans.common import fact_lines
from retailstar.schemas import CUSTOMERS, ORDER_ITEMS, PRODUCTS
from retailstar.sources import tables


def latest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed record per customer id, with the run date it came from."""
    return enrich.latest_customers(tables.customers(spark, root))


LATEST_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, ingest_date
FROM customer_feed WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_date DESC,
  customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST,
  customer_state NULLS LAST, landed_at NULLS LAST) = 1"""


def latest_products(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed record per product id, with the run date it came from."""
    return enrich.latest_products(tables.products(spark, root))


LATEST_PRODUCTS_SQL = """
SELECT product_id, product_category_name, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm, ingest_date
FROM product_feed WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingest_date DESC,
  product_category_name NULLS LAST, product_weight_g NULLS LAST, product_length_cm NULLS LAST,
  product_height_cm NULLS LAST, product_width_cm NULLS LAST, landed_at NULLS LAST) = 1"""


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed record per order id with its purchase time parsed."""
    latest = enrich.latest_orders(tables.orders(spark, root))
    return latest.select("order_id", "customer_id", "order_status",
                         parse_purchase_time("order_purchase_timestamp").alias("purchase_time"),
                         "ingest_date")


LATEST_ORDERS_SQL = """
WITH l AS (
  SELECT * FROM order_feed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC,
    customer_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST,
    landed_at NULLS LAST) = 1)
SELECT order_id, customer_id, order_status,
       """ + PURCHASE_TIME_SQL.format(t="order_purchase_timestamp") + """ AS purchase_time, ingest_date
FROM l"""


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Latest row of every order line joined to the latest row of its order,
    whatever run dates they landed on."""
    items = latest_per_key(tables.order_items(spark, root).select(
        *ORDER_ITEMS.field_names, "ingest_date", "landed_at"), "order_item_id")
    orders = enrich.latest_orders(tables.orders(spark, root))
    joined = items.drop("ingest_date", "landed_at").join(
        orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
        "order_id")
    return joined.select(
        "order_item_id", "order_id", "customer_id", "product_id", "seller_id",
        parse_purchase_time("order_purchase_timestamp").alias("purchase_time"),
        "price", "freight_value", "order_status")


CURRENT_ORDER_LINES_SQL = """
WITH i AS (
  SELECT * FROM order_item_feed
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_date DESC,
    order_id NULLS LAST, product_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST,
    freight_value NULLS LAST, landed_at NULLS LAST) = 1),
o AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC,
    customer_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST,
    landed_at NULLS LAST) = 1)
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, i.seller_id,
       """ + PURCHASE_TIME_SQL.format(t="o.order_purchase_timestamp") + """ AS purchase_time,
       i.price, i.freight_value, o.order_status
FROM i JOIN o ON i.order_id = o.order_id"""


def _per_run_date(df: DataFrame, key: str) -> DataFrame:
    """One surviving row per (key, run date)."""
    return first_per_key(df.where(F.col(key).isNotNull()), [key, "ingest_date"])


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 address history: a version per change of zip, city or state
    across a customer's run dates."""
    daily = _per_run_date(tables.customers(spark, root).select(
        *CUSTOMERS.field_names, "ingest_date", "landed_at"), "customer_id")
    addr = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    w = Window.partitionBy("customer_id").orderBy("ingest_date")
    prev = F.struct(*[F.lag(c).over(w) for c in addr])
    first = F.row_number().over(w) == 1
    changed = daily.withColumn("_new", first | ~F.struct(*addr).eqNullSafe(prev))
    versions = changed.where("_new").select("customer_id", F.col("ingest_date").alias("valid_from"), *addr)
    wv = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(wv))
    return versions.select("customer_id", "valid_from", "valid_to", *addr,
                           F.col("valid_to").isNull().alias("is_current"))


CUSTOMER_SCD2_HISTORY_SQL = """
WITH d AS (
  SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, ingest_date ORDER BY
    customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST,
    customer_state NULLS LAST, landed_at NULLS LAST) = 1),
c AS (
  SELECT *, lag((customer_zip_code_prefix, customer_city, customer_state)) OVER w AS prev,
         row_number() OVER w AS k
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_date)),
v AS (
  SELECT customer_id, ingest_date AS valid_from, customer_zip_code_prefix, customer_city, customer_state
  FROM c WHERE k = 1 OR (customer_zip_code_prefix, customer_city, customer_state) IS DISTINCT FROM prev)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       customer_zip_code_prefix, customer_city, customer_state,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM v"""


def product_recategorizations(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a product's category between consecutive run dates on
    which it landed."""
    daily = _per_run_date(tables.products(spark, root).select(
        *PRODUCTS.field_names, "ingest_date", "landed_at"), "product_id")
    w = Window.partitionBy("product_id").orderBy("ingest_date")
    x = daily.select("product_id", "ingest_date",
                     F.lag("product_category_name").over(w).alias("old_category"),
                     F.col("product_category_name").alias("new_category"),
                     F.row_number().over(w).alias("k"))
    return x.where((F.col("k") > 1) & ~F.col("old_category").eqNullSafe(F.col("new_category"))).drop("k")


PRODUCT_RECATEGORIZATIONS_SQL = """
WITH d AS (
  SELECT * FROM product_feed WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, ingest_date ORDER BY
    product_category_name NULLS LAST, product_weight_g NULLS LAST, product_length_cm NULLS LAST,
    product_height_cm NULLS LAST, product_width_cm NULLS LAST, landed_at NULLS LAST) = 1),
c AS (
  SELECT product_id, ingest_date,
         lag(product_category_name) OVER (PARTITION BY product_id ORDER BY ingest_date) AS old_category,
         product_category_name AS new_category,
         row_number() OVER (PARTITION BY product_id ORDER BY ingest_date) AS k
  FROM d)
SELECT product_id, ingest_date, old_category, new_category FROM c
WHERE k > 1 AND old_category IS DISTINCT FROM new_category"""


def stale_order_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose status as loaded differs from their order's latest
    landed status: loaded lines are never updated.  Case and outer spaces
    do not count; NULL equals only NULL."""
    latest = enrich.latest_orders(tables.orders(spark, root)).select(
        "order_id", F.col("ingest_date").alias("status_date"), status_key("order_status").alias("current_status"))
    lines = fact_lines(spark, root).select(
        "order_item_id", "order_id", "load_date", status_key("order_status").alias("loaded_status"))
    return (lines.join(latest, "order_id").where(~F.col("loaded_status").eqNullSafe(F.col("current_status")))
            .select("order_item_id", "order_id", "load_date", "loaded_status", "status_date", "current_status"))


STALE_ORDER_STATUSES_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
l AS (
  SELECT order_id, ingest_date AS status_date, lower(trim(order_status)) AS current_status FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC, customer_id NULLS LAST,
    order_status NULLS LAST, order_purchase_timestamp NULLS LAST, landed_at NULLS LAST) = 1)
SELECT order_item_id, order_id, load_date, lower(trim(order_status)) AS loaded_status, status_date, current_status
FROM f JOIN l USING (order_id) WHERE lower(trim(order_status)) IS DISTINCT FROM current_status"""


ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def order_lines_with_address_at_load(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the customer's address as known on the run date
    that loaded it; NULL when the customer had not landed by then.

    Each landed address holds from its run date until the customer's next one,
    so a line meets at most one and no line is multiplied by the join.
    """
    known = _per_run_date(tables.customers(spark, root).where("customer_id is not null"), "customer_id")
    # A customer has at most one row per run date in this window.
    until = F.lead("ingest_date").over(Window.partitionBy("customer_id").orderBy("ingest_date"))
    known = enrich.exchanged(known.select(F.col("customer_id").alias("_id"), F.col("ingest_date").alias("address_date"),
                                          until.alias("_until"), *ADDRESS))
    lines = fact_lines(spark, root).select("order_item_id", "order_id", "customer_id", "load_date")
    held = ((F.col("customer_id") == F.col("_id")) & (F.col("load_date") >= F.col("address_date"))
            & (F.col("_until").isNull() | (F.col("load_date") < F.col("_until"))))
    return lines.join(known, held, "left").select(*lines.columns, "address_date", *ADDRESS)


ORDER_LINES_WITH_ADDRESS_AT_LOAD_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """
SELECT f.order_item_id, f.order_id, f.customer_id, f.load_date, c.ingest_date AS address_date,
       c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM f LEFT JOIN customer_feed c ON c.customer_id = f.customer_id AND c.ingest_date <= f.load_date
QUALIFY row_number() OVER (PARTITION BY f.order_item_id ORDER BY c.ingest_date DESC NULLS LAST,
  c.customer_unique_id NULLS LAST, c.customer_zip_code_prefix NULLS LAST, c.customer_city NULLS LAST,
  c.customer_state NULLS LAST, c.landed_at NULLS LAST) = 1"""
