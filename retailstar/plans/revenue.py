"""Revenue reports over the cumulative order-line fact.

Every report starts from the order lines as first loaded (see
``operators.fact``); money is summed as integer cents.  Lookups of the
current product category and customer state are partial aggregates joined by
id.  Grouped results use partial aggregation, top-k results use
``limit``/window-group-limit pushdown, and the few windows without a
partition key run over per-day or per-band results whose size is bounded by
the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions import cents
from retailstar.operators.enrich import (CUSTOMER_LOOKUP_SQL, PRODUCT_LOOKUP_SQL, exchanged,
                                         product_lookup, with_category, with_state)
from retailstar.operators.fact import FIRST_LOADED_LINES_SQL
from retailstar.plans.common import fact_lines, is_status
from retailstar.session import shared_dir
from retailstar.sources import tables


def _delivered(lines: DataFrame) -> DataFrame:
    return lines.where(is_status("delivered"))


def _not_canceled(lines: DataFrame) -> DataFrame:
    return lines.where(~is_status("canceled"))


def delivered_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue (cents) and item count per current product category."""
    lines = with_category(_delivered(fact_lines(spark, root)), tables.products(spark, root))
    return lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(cents("price")).alias("revenue_cents"))


DELIVERED_REVENUE_BY_CATEGORY_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + """
SELECT lp.product_category_name, count(*) AS n_items,
       sum(CAST(round(f.price * 100) AS BIGINT)) AS revenue_cents
FROM f LEFT JOIN lp ON f.product_id = lp.product_id
WHERE lower(trim(f.order_status)) = 'delivered'
GROUP BY lp.product_category_name"""


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase date: orders, lines, canceled lines, and revenue and freight
    in cents over the lines that are not canceled."""
    lines = fact_lines(spark, root).where(F.col("order_date_id").isNotNull())
    live = ~is_status("canceled")
    return lines.groupBy(F.col("order_date_id").alias("order_date")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_status("canceled"), 1)).alias("canceled_lines"),
        F.sum(F.when(live, cents("price"))).alias("revenue_cents"),
        F.sum(F.when(live, cents("freight_value"))).alias("freight_cents"))


DAILY_REVENUE_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """
SELECT CAST(purchase_time AS DATE) AS order_date, count(DISTINCT order_id) AS orders,
       count(*) AS lines,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'canceled') AS canceled_lines,
       sum(CAST(round(price * 100) AS BIGINT)) FILTER (
           WHERE coalesce(lower(trim(order_status)) <> 'canceled', true)) AS revenue_cents,
       sum(CAST(round(freight_value * 100) AS BIGINT)) FILTER (
           WHERE coalesce(lower(trim(order_status)) <> 'canceled', true)) AS freight_cents
FROM f WHERE purchase_time IS NOT NULL
GROUP BY 1"""


def monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue, orders and buyers per current customer state and
    purchase month."""
    lines = _delivered(fact_lines(spark, root)).where(F.col("order_purchase_timestamp").isNotNull())
    lines = with_state(lines, tables.customers(spark, root))
    return lines.groupBy(
        "customer_state",
        F.trunc("order_date_id", "month").alias("month")).agg(
        F.sum(cents("price")).alias("revenue_cents"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("buyers"))


MONTHLY_REVENUE_BY_STATE_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + CUSTOMER_LOOKUP_SQL + """
SELECT lc.customer_state, CAST(date_trunc('month', f.purchase_time) AS DATE) AS month,
       sum(CAST(round(f.price * 100) AS BIGINT)) AS revenue_cents,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS buyers
FROM f LEFT JOIN lc ON f.customer_id = lc.customer_id
WHERE lower(trim(f.order_status)) = 'delivered' AND f.purchase_time IS NOT NULL
GROUP BY 1, 2"""


def top_products_by_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest delivered revenue per category.

    The rank filter lets Spark cut each category to ``k`` rows per task
    before the shuffle (window group limit), so a large category is not
    gathered whole.
    """
    lines = _delivered(fact_lines(spark, root)).where(F.col("product_id").isNotNull())
    lines = with_category(lines, tables.products(spark, root))
    per_product = lines.groupBy("product_category_name", "product_id").agg(
        F.sum(cents("price")).alias("revenue_cents"),
        F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("product_category_name").orderBy(
        F.col("revenue_cents").desc_nulls_last(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("product_category_name", F.col("rank").cast("int"), "product_id",
                         "revenue_cents", "lines")


TOP_PRODUCTS_BY_CATEGORY_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + """,
pp AS (
  SELECT lp.product_category_name, f.product_id,
         sum(CAST(round(f.price * 100) AS BIGINT)) AS revenue_cents, count(*) AS lines
  FROM f LEFT JOIN lp ON f.product_id = lp.product_id
  WHERE lower(trim(f.order_status)) = 'delivered' AND f.product_id IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name
      ORDER BY revenue_cents DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank
  FROM pp)
SELECT product_category_name, rank, product_id, revenue_cents, lines FROM r WHERE rank <= 5"""


def top_sellers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the highest delivered revenue.

    ``orderBy().limit()`` plans as a per-task top-k merged at the end, so no
    task sorts all sellers.
    """
    lines = _delivered(fact_lines(spark, root)).where(F.col("seller_id").isNotNull())
    per_seller = lines.groupBy("seller_id").agg(
        F.sum(cents("price")).alias("revenue_cents"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"))
    order = [F.col("revenue_cents").desc_nulls_last(), F.col("seller_id").asc()]
    top = per_seller.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "seller_id", "revenue_cents", "lines", "orders")


TOP_SELLERS_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
s AS (
  SELECT seller_id, sum(CAST(round(price * 100) AS BIGINT)) AS revenue_cents,
         count(*) AS lines, count(DISTINCT order_id) AS orders
  FROM f WHERE lower(trim(order_status)) = 'delivered' AND seller_id IS NOT NULL
  GROUP BY 1),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue_cents DESC NULLS LAST, seller_id ASC) AS INTEGER) AS rank, *
  FROM s)
SELECT rank, seller_id, revenue_cents, lines, orders FROM r WHERE rank <= 20"""


def seller_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and purchase month: lines, orders, buyers and revenue of
    orders that are not canceled."""
    lines = _not_canceled(fact_lines(spark, root)).where(
        F.col("seller_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    return lines.groupBy("seller_id", F.trunc("order_date_id", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
        F.sum(cents("price")).alias("revenue_cents"))


SELLER_MONTHLY_SALES_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """
SELECT seller_id, CAST(date_trunc('month', purchase_time) AS DATE) AS month,
       count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS buyers,
       sum(CAST(round(price * 100) AS BIGINT)) AS revenue_cents
FROM f
WHERE coalesce(lower(trim(order_status)) <> 'canceled', true)
  AND seller_id IS NOT NULL AND purchase_time IS NOT NULL
GROUP BY 1, 2"""


def order_status_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status and purchase date, each order taking the status and
    date of its line with the smallest order_item_id."""
    lines = fact_lines(spark, root)
    first_line = lines.groupBy("order_id").agg(F.min(F.struct(
        "order_item_id", "order_status", "order_date_id")).alias("w"))
    orders = first_line.select(
        F.col("w.order_date_id").alias("order_date"),
        F.lower(F.trim("w.order_status")).alias("status")).where(F.col("order_date").isNotNull())
    known = ["delivered", "shipped", "canceled"]
    return orders.groupBy("order_date").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in known],
        F.count(F.when(~F.coalesce(F.col("status").isin(known), F.lit(False)), 1)).alias("other"))


ORDER_STATUS_MIX_DAILY_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
fo AS (
  SELECT order_id, CAST(purchase_time AS DATE) AS order_date, lower(trim(order_status)) AS status
  FROM f QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1)
SELECT order_date,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(*) FILTER (WHERE status = 'shipped') AS shipped,
       count(*) FILTER (WHERE status = 'canceled') AS canceled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('delivered', 'shipped', 'canceled')) AS other
FROM fo WHERE order_date IS NOT NULL GROUP BY 1"""


def cancellation_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of order lines canceled, per current product category."""
    lines = with_category(fact_lines(spark, root), tables.products(spark, root))
    agg = lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_status("canceled"), 1)).alias("canceled"))
    return agg.withColumn("cancel_rate", F.col("canceled") / F.col("lines"))


CANCELLATION_RATE_BY_CATEGORY_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + """
SELECT lp.product_category_name, count(*) AS lines,
       count(*) FILTER (WHERE lower(trim(f.order_status)) = 'canceled') AS canceled,
       (count(*) FILTER (WHERE lower(trim(f.order_status)) = 'canceled'))::DOUBLE / count(*) AS cancel_rate
FROM f LEFT JOIN lp ON f.product_id = lp.product_id
GROUP BY 1"""


def basket_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Average lines and value (cents) per order for each purchase month."""
    lines = fact_lines(spark, root).where(F.col("order_purchase_timestamp").isNotNull())
    agg = lines.groupBy(F.trunc("order_date_id", "month").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(cents("price")).alias("cents"))
    return agg.select("month", "orders",
                      (F.col("n_lines") / F.col("orders")).alias("avg_lines"),
                      (F.col("cents") / F.col("orders")).alias("avg_order_cents"))


BASKET_SIZE_BY_MONTH_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """
SELECT CAST(date_trunc('month', purchase_time) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       count(*)::DOUBLE / count(DISTINCT order_id) AS avg_lines,
       sum(CAST(round(price * 100) AS BIGINT))::DOUBLE / count(DISTINCT order_id) AS avg_order_cents
FROM f WHERE purchase_time IS NOT NULL GROUP BY 1"""


def freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Freight as a share of item value per current customer state."""
    lines = fact_lines(spark, root).where(
        F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    lines = with_state(lines, tables.customers(spark, root))
    agg = lines.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(cents("price")).alias("price_cents"),
        F.sum(cents("freight_value")).alias("freight_cents"))
    return agg.withColumn("freight_share", F.when(
        F.col("price_cents") != 0, F.col("freight_cents") / F.col("price_cents")))


FREIGHT_SHARE_BY_STATE_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + CUSTOMER_LOOKUP_SQL + """,
a AS (
  SELECT lc.customer_state, count(*) AS lines,
         sum(CAST(round(f.price * 100) AS BIGINT)) AS price_cents,
         sum(CAST(round(f.freight_value * 100) AS BIGINT)) AS freight_cents
  FROM f LEFT JOIN lc ON f.customer_id = lc.customer_id
  WHERE f.price IS NOT NULL AND f.freight_value IS NOT NULL
  GROUP BY 1)
SELECT *, CASE WHEN price_cents <> 0 THEN freight_cents::DOUBLE / price_cents END AS freight_share FROM a"""


def _daily_cents(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date_id").isNotNull()).groupBy(
        F.col("order_date_id").alias("order_date")).agg(F.sum(cents("price")).alias("day_cents"))


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivered revenue with its running total.

    The running total is a window over the per-day result (one row per
    calendar day), which is small whatever the data size.
    """
    daily = _daily_cents(_delivered(fact_lines(spark, root)))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_cents", F.sum("day_cents").over(w))


CUMULATIVE_REVENUE_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
d AS (
  SELECT CAST(purchase_time AS DATE) AS order_date, sum(CAST(round(price * 100) AS BIGINT)) AS day_cents
  FROM f WHERE lower(trim(order_status)) = 'delivered' AND purchase_time IS NOT NULL GROUP BY 1)
SELECT order_date, day_cents,
       CAST(sum(day_cents) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_cents
FROM d"""


def revenue_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing mean of daily revenue of lines not canceled, over
    every calendar day from the first to the last purchase date."""
    daily = _daily_cents(_not_canceled(fact_lines(spark, root)))
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    # The calendar has one row per day in the range, so it can be broadcast.
    full = calendar.join(F.broadcast(daily), "order_date", "left").select(
        "order_date", F.coalesce("day_cents", F.lit(0)).cast("bigint").alias("day_cents"))
    w = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return full.withColumn("avg7_cents", F.sum("day_cents").over(w) / F.lit(7.0))


REVENUE_MOVING_AVERAGE_7D_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
d AS (
  SELECT CAST(purchase_time AS DATE) AS order_date, sum(CAST(round(price * 100) AS BIGINT)) AS day_cents
  FROM f WHERE coalesce(lower(trim(order_status)) <> 'canceled', true) AND purchase_time IS NOT NULL
  GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM d),
full_days AS (
  SELECT cal.order_date, CAST(coalesce(d.day_cents, 0) AS BIGINT) AS day_cents
  FROM cal LEFT JOIN d ON cal.order_date = d.order_date)
SELECT order_date, day_cents,
       sum(day_cents) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg7_cents
FROM full_days"""


def revenue_rollup_category_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue by category and state, with per-category, per-state
    and grand totals (a cube); ``level`` tells the grouping apart so a NULL
    category or state is not confused with a subtotal."""
    lines = _delivered(fact_lines(spark, root))
    lines = with_state(with_category(lines, tables.products(spark, root)),
                       tables.customers(spark, root))
    agg = lines.cube("product_category_name", "customer_state").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(cents("price")).alias("revenue_cents"))
    level = (F.when(F.col("gid") == 0, "both").when(F.col("gid") == 1, "category")
             .when(F.col("gid") == 2, "state").otherwise("total"))
    return agg.select(level.alias("level"), "product_category_name", "customer_state",
                      "lines", "revenue_cents")


REVENUE_ROLLUP_CATEGORY_STATE_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + "," + CUSTOMER_LOOKUP_SQL + """,
x AS (
  SELECT lp.product_category_name, lc.customer_state, f.price
  FROM f LEFT JOIN lp ON f.product_id = lp.product_id LEFT JOIN lc ON f.customer_id = lc.customer_id
  WHERE lower(trim(f.order_status)) = 'delivered')
SELECT CASE grouping(product_category_name, customer_state)
         WHEN 0 THEN 'both' WHEN 1 THEN 'category' WHEN 2 THEN 'state' ELSE 'total' END AS level,
       product_category_name, customer_state, count(*) AS lines,
       sum(CAST(round(price * 100) AS BIGINT)) AS revenue_cents
FROM x GROUP BY CUBE (product_category_name, customer_state)"""


def state_month_revenue_pivot(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Delivered revenue per current state, pivoted into one column per month
    of the first quarter of ``year`` (0 when none)."""
    lines = with_state(_delivered(fact_lines(spark, root)), tables.customers(spark, root))
    month = F.date_format("order_date_id", "yyyy-MM")
    cols = []
    for m in (1, 2, 3):
        tag = f"{year}-{m:02d}"
        cols.append(F.coalesce(F.sum(F.when(month == tag, cents("price"))), F.lit(0))
                    .cast("bigint").alias(f"m{year}_{m:02d}"))
    return lines.groupBy("customer_state").agg(*cols)


STATE_MONTH_REVENUE_PIVOT_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + CUSTOMER_LOOKUP_SQL + """,
x AS (
  SELECT lc.customer_state, strftime(f.purchase_time, '%Y-%m') AS m,
         CAST(round(f.price * 100) AS BIGINT) AS c
  FROM f LEFT JOIN lc ON f.customer_id = lc.customer_id
  WHERE lower(trim(f.order_status)) = 'delivered')
SELECT customer_state,
       CAST(coalesce(sum(c) FILTER (WHERE m = '2026-01'), 0) AS BIGINT) AS m2026_01,
       CAST(coalesce(sum(c) FILTER (WHERE m = '2026-02'), 0) AS BIGINT) AS m2026_02,
       CAST(coalesce(sum(c) FILTER (WHERE m = '2026-03'), 0) AS BIGINT) AS m2026_03
FROM x GROUP BY 1"""


def price_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact price quartiles (linear interpolation), minimum and maximum per
    current category, over lines with a price."""
    lines = with_category(fact_lines(spark, root).where(F.col("price").isNotNull()),
                          tables.products(spark, root))
    agg = lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("price").alias("min_price"),
        F.percentile("price", [0.25, 0.5, 0.75]).alias("q"),
        F.max("price").alias("max_price"))
    return agg.select("product_category_name", "lines", "min_price",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"), "max_price")


PRICE_PERCENTILES_BY_CATEGORY_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + """
SELECT lp.product_category_name, count(*) AS lines, min(f.price) AS min_price,
       quantile_cont(f.price, 0.25) AS p25, quantile_cont(f.price, 0.5) AS p50,
       quantile_cont(f.price, 0.75) AS p75, max(f.price) AS max_price
FROM f LEFT JOIN lp ON f.product_id = lp.product_id
WHERE f.price IS NOT NULL GROUP BY 1"""


def order_value_histogram(spark: SparkSession, root: str, band: int = 5000) -> DataFrame:
    """Orders per order-value band of ``band`` cents, with each band's share."""
    per_order = fact_lines(spark, root).groupBy("order_id").agg(
        F.coalesce(F.sum(cents("price")), F.lit(0)).alias("value"))
    bands = per_order.groupBy(
        (F.floor(F.col("value") / band) * band).cast("bigint").alias("band_start")).agg(
        F.count(F.lit(1)).alias("orders"))
    # One row per band: the total is a window over a tiny result.
    return bands.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


ORDER_VALUE_HISTOGRAM_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
v AS (SELECT order_id, coalesce(sum(CAST(round(price * 100) AS BIGINT)), 0) AS value FROM f GROUP BY 1),
b AS (SELECT CAST(floor(value / 5000) * 5000 AS BIGINT) AS band_start, count(*) AS orders FROM v GROUP BY 1)
SELECT band_start, orders, orders::DOUBLE / sum(orders) OVER () AS share FROM b"""


def freight_per_kg_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Freight per kilogram and per litre of package volume, per current
    category, over lines whose freight and product measures are positive."""
    lines = fact_lines(spark, root).select("product_id", "freight_value")
    lookup = product_lookup(tables.products(spark, root))
    x = lines.join(exchanged(lookup), "product_id", "left")
    measures = ["freight_value", "product_weight_g", "product_length_cm",
                "product_height_cm", "product_width_cm"]
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.coalesce(F.col(m) > 0, F.lit(False))
    agg = x.where(cond).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("grams"),
        F.sum(F.col("product_length_cm") * F.col("product_height_cm")
              * F.col("product_width_cm")).alias("cm3"))
    return agg.select("product_category_name", "lines",
                      (F.col("freight") / (F.col("grams") / 1000)).alias("freight_per_kg"),
                      (F.col("freight") / (F.col("cm3") / 1000)).alias("freight_per_litre"))


FREIGHT_PER_KG_BY_CATEGORY_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + """
SELECT lp.product_category_name, count(*) AS lines,
       sum(f.freight_value) / (sum(lp.product_weight_g) / 1000) AS freight_per_kg,
       sum(f.freight_value) / (sum(lp.product_length_cm * lp.product_height_cm * lp.product_width_cm) / 1000) AS freight_per_litre
FROM f LEFT JOIN lp ON f.product_id = lp.product_id
WHERE f.freight_value > 0 AND lp.product_weight_g > 0 AND lp.product_length_cm > 0
  AND lp.product_height_cm > 0 AND lp.product_width_cm > 0
GROUP BY 1"""


def seller_state_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: lines, customer states and buyers served, and the share of
    its lines in its top state (most lines, ties to the smallest code)."""
    lines = with_state(fact_lines(spark, root).where(F.col("seller_id").isNotNull()),
                       tables.customers(spark, root))
    # A customer has exactly one current state, so a seller's buyers are the
    # sum of its distinct customers per state: one pass over the lines.
    per_state = lines.groupBy("seller_id", "customer_state").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("b"))
    out = per_state.groupBy("seller_id").agg(
        F.sum("n").alias("lines"),
        F.count("customer_state").alias("states"),
        F.sum("b").alias("buyers"),
        F.min(F.when(F.col("customer_state").isNotNull(),
                     F.struct((-F.col("n")).alias("neg"), F.col("customer_state").alias("s"),
                              F.col("n").alias("n")))).alias("top"))
    return out.select("seller_id", "lines", "states", "buyers",
                      F.col("top.s").alias("top_state"),
                      (F.col("top.n") / F.col("lines")).alias("top_share"))


SELLER_STATE_REACH_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + CUSTOMER_LOOKUP_SQL + """,
x AS (
  SELECT f.seller_id, f.customer_id, lc.customer_state
  FROM f LEFT JOIN lc ON f.customer_id = lc.customer_id WHERE f.seller_id IS NOT NULL),
ps AS (SELECT seller_id, customer_state, count(*) AS n FROM x GROUP BY 1, 2),
t AS (
  SELECT seller_id, customer_state AS top_state, n FROM ps WHERE customer_state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY n DESC, customer_state ASC) = 1),
s AS (
  SELECT seller_id, count(*) AS lines, count(DISTINCT customer_state) AS states,
         count(DISTINCT customer_id) AS buyers FROM x GROUP BY 1)
SELECT s.seller_id, s.lines, s.states, s.buyers, t.top_state, t.n::DOUBLE / s.lines AS top_share
FROM s LEFT JOIN t ON s.seller_id = t.seller_id"""


def fact_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders and revenue per order-date partition of the cumulative
    fact, including the undated (NULL) partition."""
    lines = fact_lines(spark, root)
    return lines.groupBy("order_date_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(cents("price")).alias("revenue_cents"))


FACT_PARTITION_SIZES_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """
SELECT CAST(purchase_time AS DATE) AS order_date_id, count(*) AS lines,
       count(DISTINCT order_id) AS orders, sum(CAST(round(price * 100) AS BIGINT)) AS revenue_cents
FROM f GROUP BY 1"""


def price_outliers(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Lines priced over ``factor`` times their product's median price.

    The exact median is a grouped ``percentile`` (value counts merged
    map-side), joined back by product id; a hot product's partition is split
    by adaptive skew-join handling.
    """
    lines = fact_lines(spark, root).select("order_item_id", "product_id", "price")
    medians = lines.where(F.col("price").isNotNull()).groupBy("product_id").agg(
        F.percentile("price", 0.5).alias("product_median"))
    return lines.join(exchanged(medians), "product_id").where(
        F.col("price") > F.col("product_median") * factor).select(
        "order_item_id", "product_id", "price", "product_median")


PRICE_OUTLIERS_SQL = "WITH " + FIRST_LOADED_LINES_SQL + """,
m AS (SELECT product_id, quantile_cont(price, 0.5) AS product_median FROM f
      WHERE price IS NOT NULL GROUP BY 1)
SELECT f.order_item_id, f.product_id, f.price, m.product_median
FROM f JOIN m ON f.product_id = m.product_id WHERE f.price > 10 * m.product_median"""


def category_pairs_in_orders(spark: SparkSession, root: str) -> DataFrame:
    """How often two current categories are bought in the same order (not
    canceled), with support and lift.

    Orders are first reduced to their sorted category set and counted per
    distinct set (a partial aggregate); pairs are expanded from the distinct
    sets only, whose number is bounded by the category list, never per order.
    """
    lines = _not_canceled(fact_lines(spark, root)).select("order_id", "product_id")
    lines = with_category(lines, tables.products(spark, root)).where(
        F.col("product_category_name").isNotNull())
    sets = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_category_name")).alias("cats"))
    # One row per distinct category set; the total order count rides along
    # as a window over this small result, so no join without keys is needed.
    set_counts = (sets.groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("total", F.sum("n").over(Window.partitionBy())))
    # Read by both the pair and the single-category counts; a small table,
    # checkpointed so the order lines behind it are computed once.
    shared_dir(spark)
    set_counts = set_counts.checkpoint()
    singles = (set_counts.select(F.explode("cats").alias("c"), "n")
               .groupBy("c").agg(F.sum("n").alias("with_c")))
    pairs = (set_counts
             .select(F.posexplode("cats").alias("i", "a"), "cats", "n", "total")
             .select("a", F.explode(F.slice("cats", F.col("i") + 2, F.size("cats"))).alias("b"), "n", "total")
             .groupBy(F.col("a").alias("category_a"), F.col("b").alias("category_b"))
             .agg(F.sum("n").alias("together"), F.max("total").alias("total")))
    # singles has one row per category: small enough to broadcast.
    out = (pairs
           .join(F.broadcast(singles.select(F.col("c").alias("category_a"), F.col("with_c").alias("na"))), "category_a")
           .join(F.broadcast(singles.select(F.col("c").alias("category_b"), F.col("with_c").alias("nb"))), "category_b"))
    support = F.col("together") / F.col("total")
    lift = support / ((F.col("na") / F.col("total")) * (F.col("nb") / F.col("total")))
    return out.select("category_a", "category_b", "together",
                      support.alias("support"), lift.alias("lift"))


CATEGORY_PAIRS_IN_ORDERS_SQL = "WITH " + FIRST_LOADED_LINES_SQL + "," + PRODUCT_LOOKUP_SQL + """,
oc AS (
  SELECT DISTINCT f.order_id, lp.product_category_name AS c
  FROM f JOIN lp ON f.product_id = lp.product_id
  WHERE coalesce(lower(trim(f.order_status)) <> 'canceled', true) AND lp.product_category_name IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM oc),
per_c AS (SELECT c, count(*) AS k FROM oc GROUP BY 1),
p AS (SELECT a.c AS category_a, b.c AS category_b, count(*) AS together
      FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c GROUP BY 1, 2)
SELECT p.category_a, p.category_b, p.together, p.together::DOUBLE / n.n AS support,
       (p.together::DOUBLE / n.n) / ((ca.k::DOUBLE / n.n) * (cb.k::DOUBLE / n.n)) AS lift
FROM p, n, per_c ca, per_c cb WHERE ca.c = p.category_a AND cb.c = p.category_b"""
