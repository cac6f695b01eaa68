"""Approximate answers where exact ones cost a full sort or a wide distinct.

* distinct buyers per day: lines are counted per day and account first, so
  each day's accounts are then counted exactly without a wide distinct;
* price quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter products: counts per product are a partial aggregate, so the
  listed counts are exact and the one-percent threshold is a scalar subquery;
* a reproducible sample: a seeded hash of the order id, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import status_key
from retailstar.operators.enrich import with_category
from retailstar.operators.fact import FIRST_LOADED_LINES_SQL
from retailstar.plans.common import fact_lines
from retailstar.sources import tables


def approx_distinct_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying accounts and lines per purchase date.

    A hot account or day is combined map-side, in both steps.
    """
    accounts = fact_lines(spark, root).where(F.col("order_date_id").isNotNull()).groupBy(
        F.col("order_date_id").alias("order_date"), "customer_id").agg(F.count(F.lit(1)).alias("lines"))
    return accounts.groupBy("order_date").agg(
        F.count("customer_id").alias("approx_buyers"), F.sum("lines").alias("lines"))


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th price percentile per current
    category; each is a price that occurs, with rank error at most
    n / ``accuracy``."""
    lines = with_category(fact_lines(spark, root).where(F.col("price").isNotNull()),
                          tables.products(spark, root))
    agg = lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("product_category_name", "lines", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all order lines with a product."""
    lines = fact_lines(spark, root).where(F.col("product_id").isNotNull())
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = lines.agg(F.count(F.lit(1)))
    return per.where(F.col("est_lines") >= F.lit(share) * total.scalar())


APPROX_TOP_PRODUCTS_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
p AS (SELECT product_id, count(*) AS est_lines FROM f WHERE product_id IS NOT NULL GROUP BY 1)
SELECT * FROM p WHERE est_lines >= 0.01 * (SELECT count(*) FROM f WHERE product_id IS NOT NULL)"""


def sample_orders_by_status(spark: SparkSession, root: str, seed: int = 42,
                            fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of orders within each status: an order is kept
    when a seeded 64-bit hash of its id falls in the lowest ``fraction`` of
    the hash range, so the decision depends on seed and order id only."""
    lines = fact_lines(spark, root)
    per_order = lines.groupBy("order_id").agg(
        F.min(F.struct("order_item_id", "order_status")).alias("first"),
        F.count(F.lit(1)).alias("lines"))
    buckets = 1 << 20
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(buckets))
    kept = per_order.where(h < F.lit(int(fraction * buckets)))
    return kept.select("order_id", status_key("first.order_status").alias("status"), "lines")
