"""Current attributes of customers and products, for enriching order lines.

Reports describe a line by the customer's and product's latest landed row
(latest run date, then the first sorted on the other feed columns).  Both
lookups are one partial aggregate keyed on the id, so they are as wide as the
number of customers or products, never the number of lines.  Joining them to
the lines is left to the optimizer: adaptive execution broadcasts the lookup
when its measured size is small and otherwise sort-merge joins, splitting
the partition of a hot product or account.  Only joins whose sides were both
exchanged for the join are split, so lookups pass through ``exchanged`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import category_key, state_key
from retailstar.operators.dedup import latest_per_key
from retailstar.schemas import CUSTOMERS, ORDERS, PRODUCTS


def latest_customers(customers: DataFrame) -> DataFrame:
    """Latest landed row per non-NULL customer_id, with its ``ingest_date``."""
    cols = CUSTOMERS.field_names + ["ingest_date", "landed_at"]
    return latest_per_key(customers.select(*cols), "customer_id").drop("landed_at")


def latest_products(products: DataFrame) -> DataFrame:
    """Latest landed row per product_id, with its ``ingest_date``."""
    cols = PRODUCTS.field_names + ["ingest_date", "landed_at"]
    return latest_per_key(products.select(*cols), "product_id").drop("landed_at")


def latest_orders(orders: DataFrame) -> DataFrame:
    """Latest landed row per order_id, with its ``ingest_date``."""
    cols = ORDERS.field_names + ["ingest_date", "landed_at"]
    return latest_per_key(orders.select(*cols), "order_id").drop("landed_at")


def customer_lookup(customers: DataFrame) -> DataFrame:
    """customer_id -> person (customer_unique_id) and normalized state."""
    latest = latest_customers(customers)
    return latest.select(
        "customer_id",
        F.col("customer_unique_id").alias("person"),
        state_key("customer_state").alias("customer_state"))


def product_lookup(products: DataFrame) -> DataFrame:
    """product_id -> normalized category and latest measures."""
    latest = latest_products(products)
    return latest.select(
        "product_id",
        category_key("product_category_name").alias("product_category_name"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def exchanged(lookup: DataFrame) -> DataFrame:
    """``lookup`` free of the partitioning its aggregation left behind.

    A lookup still partitioned by the join key needs no exchange for the join,
    and adaptive execution then cannot split a hot key of the other side.
    """
    return lookup.hint("rebalance")


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines plus the normalized category of their product (NULL when none)."""
    lookup = product_lookup(products).select("product_id", "product_category_name")
    return lines.join(exchanged(lookup), "product_id", "left")


def with_state(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines plus the normalized state of their customer (NULL when none)."""
    lookup = customer_lookup(customers).select("customer_id", "customer_state")
    return lines.join(exchanged(lookup), "customer_id", "left")


def with_person(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines of known persons only, with ``person``."""
    lookup = customer_lookup(customers).select("customer_id", "person")
    return lines.join(exchanged(lookup.where(F.col("person").isNotNull())), "customer_id", "inner")


# Reference SQL (DuckDB dialect) for the lookups, used by the tests.

CUSTOMER_LOOKUP_SQL = """
lc AS (
  SELECT customer_id, customer_unique_id AS person, upper(trim(customer_state)) AS customer_state
  FROM customer_feed WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY ingest_date DESC, customer_unique_id ASC NULLS LAST,
             customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST,
             customer_state ASC NULLS LAST, landed_at ASC NULLS LAST) = 1)"""

PRODUCT_LOOKUP_SQL = """
lp AS (
  SELECT product_id, nullif(lower(trim(product_category_name)), '') AS product_category_name,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM product_feed WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY ingest_date DESC, product_category_name ASC NULLS LAST,
             product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
             product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST,
             landed_at ASC NULLS LAST) = 1)"""
