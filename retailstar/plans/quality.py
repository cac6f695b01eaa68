"""Data-quality reports on the feeds as landed.

These read the raw feed tables, repeats included, and profile what arrived:
row and key counts, NULLs, conflicting repeats, orphans, late files and
unreadable purchase times.  All are grouped aggregates or anti joins keyed on
ids; lookups of "does this id exist anywhere" are distinct id lists, which the
optimizer broadcasts only when their measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions import (city_key, has_zone_offset, order_date,
                                  parse_purchase_time, partition_text,
                                  status_key)
from retailstar.operators.enrich import exchanged
from retailstar.operators.fact import PURCHASE_TIME_SQL
from retailstar.schemas import FEEDS
from retailstar.sources import tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct non-NULL keys and NULL keys per feed and run date."""
    parts = []
    for spec in FEEDS:
        df = tables.read_table(spark, root, spec.table)
        parts.append(df.groupBy("ingest_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(spec.key).alias("distinct_keys"),
            F.count(F.when(F.col(spec.key).isNull(), 1)).alias("null_keys"),
        ).select(F.lit(spec.table).alias("feed"), "ingest_date", "rows",
                 "distinct_keys", "null_keys"))
    return _union(parts)


BATCH_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.table}' AS feed, ingest_date, count(*) AS rows, count(DISTINCT {s.key}) AS distinct_keys, "
    f"count(*) FILTER (WHERE {s.key} IS NULL) AS null_keys FROM {s.table} GROUP BY ingest_date"
    for s in FEEDS)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per column of every feed table (one scan per table)."""
    parts = []
    for spec in FEEDS:
        df = tables.read_table(spark, root, spec.table)
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        long = counts.unpivot("rows", cols, "column_name", "nulls")
        parts.append(long.select(F.lit(spec.table).alias("table_name"), "column_name",
                                 "rows", F.col("nulls").cast("bigint").alias("nulls")))
    return _union(parts)


def _null_profile_sql() -> str:
    cols = {
        "customer_feed": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                          "customer_city", "customer_state", "ingest_date", "landed_at"],
        "product_feed": ["product_id", "product_category_name", "product_weight_g",
                         "product_length_cm", "product_height_cm", "product_width_cm",
                         "ingest_date", "landed_at"],
        "order_feed": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                       "ingest_date", "landed_at"],
        "order_item_feed": ["order_id", "order_item_id", "product_id", "seller_id", "price",
                            "freight_value", "ingest_date", "landed_at"],
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
        for t, cs in cols.items() for c in cs)


NULL_PROFILE_SQL = _null_profile_sql()


def duplicate_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys landing more than once on a run date with differing contents.

    Two partial aggregates: rows per (key, date, version), then versions per
    (key, date); exact repeats collapse before the second shuffle.
    """
    parts = []
    for spec in FEEDS:
        df = tables.read_table(spark, root, spec.table).where(F.col(spec.key).isNotNull())
        version = F.struct(*[F.col(c) for c in spec.field_names])
        per_version = df.groupBy(spec.key, "ingest_date", version.alias("v")).agg(
            F.count(F.lit(1)).alias("n"))
        per_key = per_version.groupBy(spec.key, "ingest_date").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        parts.append(per_key.where(F.col("versions") >= 2).select(
            F.lit(spec.table).alias("feed"), F.col(spec.key).cast("string").alias("key_value"),
            "ingest_date", "rows", "versions"))
    return _union(parts)


DUPLICATE_KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.table}' AS feed, {s.key} AS key_value, ingest_date, count(*) AS rows, "
    f"count(DISTINCT ({', '.join(s.field_names)})) AS versions "
    f"FROM {s.table} WHERE {s.key} IS NOT NULL GROUP BY {s.key}, ingest_date "
    f"HAVING count(DISTINCT ({', '.join(s.field_names)})) >= 2"
    for s in FEEDS)


def _unknown(pairs: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows of ``pairs`` whose ``key`` is missing or not in ``known``.

    Missing keys match nothing and would all meet in one task, so they do not
    take part in the join.
    """
    named = pairs.where(F.col(key).isNotNull()).join(exchanged(known), key, "left_anti")
    return named.unionByName(pairs.where(F.col(key).isNull()))


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """(order_item_id, order_id) pairs whose order never lands or is missing."""
    items = tables.order_items(spark, root)
    order_ids = tables.orders(spark, root).select("order_id").distinct()
    pairs = items.groupBy("order_item_id", "order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingest_date").alias("first_ingest_date"))
    return _unknown(pairs, order_ids, "order_id").select(
        "order_item_id", "order_id", "rows", "first_ingest_date")


ORPHAN_ITEMS_SQL = """
SELECT order_item_id, order_id, count(*) AS rows, min(ingest_date) AS first_ingest_date
FROM order_item_feed i
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.order_id = i.order_id)
GROUP BY 1, 2"""


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no order line on any run date."""
    orders = tables.orders(spark, root)
    item_orders = tables.order_items(spark, root).select("order_id").where(
        F.col("order_id").isNotNull()).distinct()
    per_order = orders.groupBy("order_id").agg(
        F.min("ingest_date").alias("first_ingest_date"), F.count(F.lit(1)).alias("copies"))
    return per_order.join(item_orders, "order_id", "left_anti")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, min(ingest_date) AS first_ingest_date, count(*) AS copies
FROM order_feed o
WHERE NOT EXISTS (SELECT 1 FROM order_item_feed i WHERE i.order_id = o.order_id)
GROUP BY 1"""


def late_items_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that never load because every copy lands on another run
    date than any copy of their order."""
    items = tables.order_items(spark, root).select("order_item_id", "order_id", "ingest_date")
    order_days = tables.orders(spark, root).select("order_id", "ingest_date").distinct()
    joined_ids = items.join(order_days, ["order_id", "ingest_date"], "left_semi").select(
        "order_item_id").distinct()
    never = items.join(joined_ids, "order_item_id", "left_anti")
    per_item = never.groupBy("order_item_id").agg(F.min(F.struct(
        "ingest_date", F.col("order_id").isNull().alias("no_order"), "order_id")).alias("w"))
    per_item = per_item.select("order_item_id", F.col("w.order_id").alias("order_id"),
                               F.col("w.ingest_date").alias("first_item_date"))
    first_order = order_days.groupBy("order_id").agg(F.min("ingest_date").alias("first_order_date"))
    return per_item.join(first_order, "order_id").select(
        "order_item_id", "order_id", "first_item_date", "first_order_date")


LATE_ITEMS_DROPPED_SQL = """
WITH j AS (
  SELECT DISTINCT i.order_item_id FROM order_item_feed i JOIN order_feed o
  ON i.order_id = o.order_id AND i.ingest_date = o.ingest_date),
n AS (SELECT * FROM order_item_feed WHERE order_item_id NOT IN (SELECT order_item_id FROM j)),
fd AS (SELECT order_item_id, min(ingest_date) AS first_item_date FROM n GROUP BY 1),
pi AS (
  SELECT n.order_item_id, min(n.order_id) AS order_id, fd.first_item_date
  FROM n JOIN fd ON n.order_item_id = fd.order_item_id AND n.ingest_date = fd.first_item_date
  GROUP BY n.order_item_id, fd.first_item_date),
fo AS (SELECT order_id, min(ingest_date) AS first_order_date FROM order_feed GROUP BY 1)
SELECT pi.order_item_id, pi.order_id, pi.first_item_date, fo.first_order_date
FROM pi JOIN fo ON pi.order_id = fo.order_id"""


def orders_with_unknown_customer(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, customer_id) pairs whose account never lands in the
    customer feed, or is missing."""
    orders = tables.orders(spark, root)
    known = tables.customers(spark, root).select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    pairs = orders.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingest_date").alias("first_ingest_date"))
    return _unknown(pairs, known, "customer_id").select(
        "order_id", "customer_id", "rows", "first_ingest_date")


ORDERS_WITH_UNKNOWN_CUSTOMER_SQL = """
SELECT order_id, customer_id, count(*) AS rows, min(ingest_date) AS first_ingest_date
FROM order_feed o
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id)
GROUP BY 1, 2"""


def late_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files (feed, run date, arrival time) that arrived on or after
    the day after their run date."""
    def late(df: DataFrame, feed) -> DataFrame:
        days = F.datediff(F.to_date("landed_at"), F.col("ingest_date"))
        return (df.where(days >= 1)
                .groupBy(feed.alias("feed"), "ingest_date", "landed_at")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select("feed", "ingest_date", "landed_at",
                        F.datediff(F.to_date("landed_at"), F.col("ingest_date")).cast("int").alias("days_late"),
                        "rows"))
    parts = [late(tables.read_table(spark, root, s.table).select("ingest_date", "landed_at"),
                  F.lit(s.table)) for s in FEEDS]
    lines = tables.read_table(spark, root, "feed_lines").select("feed", "ingest_date", "landed_at")
    parts.append(late(lines, F.concat(F.lit("feed_lines:"), F.col("feed"))))
    return _union(parts)


LATE_LANDED_FILES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{s.table}' AS feed, ingest_date, landed_at, "
     f"CAST(date_diff('day', ingest_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late, count(*) AS rows "
     f"FROM {s.table} WHERE CAST(landed_at AS DATE) > ingest_date GROUP BY 1, 2, 3" for s in FEEDS]
    + ["SELECT 'feed_lines:' || feed AS feed, ingest_date, landed_at, "
       "CAST(date_diff('day', ingest_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late, count(*) AS rows "
       "FROM feed_lines WHERE CAST(landed_at AS DATE) > ingest_date GROUP BY 1, 2, 3"])


def timestamp_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: purchase-time text that is missing, unreadable, zoned,
    stale (over 30 days before the run date) or in the future."""
    df = tables.orders(spark, root).select("ingest_date", "order_purchase_timestamp")
    t = parse_purchase_time("order_purchase_timestamp")
    day_start = F.col("ingest_date").cast("timestamp_ntz")
    x = df.select("ingest_date", F.col("order_purchase_timestamp").alias("text"), t.alias("t"))
    return x.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
        F.count(F.when(F.col("text").isNotNull() & F.col("t").isNull(), 1)).alias("unreadable"),
        F.count(F.when(F.col("t").isNotNull() & has_zone_offset("text"), 1)).alias("with_offset"),
        F.count(F.when(F.col("t") < F.timestamp_add("DAY", F.lit(-30), day_start), 1)).alias("stale"),
        F.count(F.when(F.col("t") >= F.timestamp_add("DAY", F.lit(1), day_start), 1)).alias("future"))


TIMESTAMP_QUALITY_DAILY_SQL = """
WITH x AS (
  SELECT ingest_date, order_purchase_timestamp AS text,
         """ + PURCHASE_TIME_SQL.format(t="order_purchase_timestamp") + r""" AS t
  FROM order_feed)
SELECT ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE text IS NOT NULL AND t IS NULL) AS unreadable,
       count(*) FILTER (WHERE t IS NOT NULL AND regexp_matches(text, '(Z|[+-]\d{2}:\d{2})$')) AS with_offset,
       count(*) FILTER (WHERE t < CAST(ingest_date AS TIMESTAMP) - INTERVAL 30 DAY) AS stale,
       count(*) FILTER (WHERE t >= CAST(ingest_date AS TIMESTAMP) + INTERVAL 1 DAY) AS future
FROM x GROUP BY 1"""


def order_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Order status normal forms with their raw spellings, rows and orders."""
    df = tables.orders(spark, root)
    return df.groupBy(status_key("order_status").alias("status")).agg(
        F.countDistinct("order_status").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("orders"))


ORDER_STATUS_VALUES_SQL = """
SELECT lower(trim(order_status)) AS status, count(DISTINCT order_status) AS spellings,
       count(*) AS rows, count(DISTINCT order_id) AS orders
FROM order_feed GROUP BY 1"""


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """City spellings grouped by normal form (Unicode NFC, case, spacing)."""
    df = tables.customers(spark, root).where(F.col("customer_city").isNotNull())
    # Normalize each distinct spelling once, then aggregate by normal form.
    spellings = df.groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("rows"))
    keyed = spellings.withColumn("city_key", city_key("customer_city"))
    per_key = keyed.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
    customers = (df.select("customer_city", "customer_id")
                 .join(exchanged(keyed.select("customer_city", "city_key")), "customer_city")
                 .groupBy("city_key").agg(F.countDistinct("customer_id").alias("customers")))
    return per_key.join(customers, "city_key").select("city_key", "variants", "rows", "customers")


CITY_NAME_VARIANTS_SQL = r"""
WITH x AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(customer_city)), '\s+', ' ', 'g')) AS city_key,
         customer_city, customer_id
  FROM customer_feed WHERE customer_city IS NOT NULL)
SELECT city_key, count(DISTINCT customer_city) AS variants, count(*) AS rows,
       count(DISTINCT customer_id) AS customers
FROM x GROUP BY 1"""


def parse_order_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct purchase-time text with its parsed time, date and date
    partition text."""
    texts = tables.orders(spark, root).select(
        F.col("order_purchase_timestamp").alias("raw_text")).where(
        F.col("raw_text").isNotNull()).distinct()
    parsed = texts.withColumn("purchase_time", parse_purchase_time("raw_text"))
    return (parsed.withColumn("order_date", order_date("purchase_time"))
            .withColumn("dt", partition_text("order_date")))


PARSE_ORDER_TIMESTAMPS_SQL = """
WITH x AS (
  SELECT DISTINCT order_purchase_timestamp AS raw_text FROM order_feed
  WHERE order_purchase_timestamp IS NOT NULL),
p AS (SELECT raw_text, """ + PURCHASE_TIME_SQL.format(t="raw_text") + """ AS purchase_time FROM x)
SELECT raw_text, purchase_time, CAST(purchase_time AS DATE) AS order_date,
       strftime(CAST(purchase_time AS DATE), '%Y-%m-%d') AS dt
FROM p"""


def landing_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run dates on which a feed landed under half or over twice its usual rows.

    Usual is the median of the same weekday in the four weeks before, so one odd
    day does not shift it.  Days without landed rows count as zero; days without
    four earlier ones are not judged.
    """
    landed = _union([tables.read_table(spark, root, s.table).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(s.table).alias("feed"), "ingest_date", "rows") for s in FEEDS])
    span = landed.agg(F.explode(F.sequence(F.min("ingest_date"), F.max("ingest_date"))).alias("ingest_date"))
    calendar = span.withColumn("feed", F.explode(F.array(*[F.lit(s.table) for s in FEEDS])))
    # One row per feed and day.
    days = calendar.join(landed, ["feed", "ingest_date"], "left").fillna(0, ["rows"])
    order = Window.partitionBy("feed").orderBy("ingest_date")
    days = days.withColumn("before", F.sort_array(F.array(*[F.lag("rows", 7 * week).over(order) for week in range(1, 5)])))
    expected = (F.col("before")[1] + F.col("before")[2]) / 2
    alert = F.when(F.col("rows") < expected / 2, "drop").when(F.col("rows") > expected * 2, "surge")
    return (days.where(F.col("before")[0].isNotNull())
            .select("feed", "ingest_date", "rows", expected.alias("expected"), alert.alias("alert")).where("alert is not null"))


LANDING_VOLUME_ALERTS_SQL = "WITH n AS (" + " UNION ALL ".join(
    f"SELECT '{s.table}' AS feed, ingest_date, count(*) AS rows FROM {s.table} GROUP BY 2" for s in FEEDS) + """),
d AS (SELECT CAST(unnest(generate_series((SELECT min(ingest_date) FROM n), (SELECT max(ingest_date) FROM n), INTERVAL 1 DAY)) AS DATE) AS ingest_date),
c AS (SELECT feed, d.ingest_date, coalesce(n.rows, 0) AS rows FROM d CROSS JOIN (SELECT DISTINCT feed FROM n) f
      LEFT JOIN n USING (feed, ingest_date)),
e AS (SELECT c.feed, c.ingest_date, c.rows, median(b.rows) AS expected, count(*) AS weeks
      FROM c JOIN c b ON b.feed = c.feed AND date_diff('day', b.ingest_date, c.ingest_date) IN (7, 14, 21, 28)
      GROUP BY 1, 2, 3)
SELECT feed, ingest_date, rows, expected, CASE WHEN rows < expected / 2 THEN 'drop' ELSE 'surge' END AS alert
FROM e WHERE weeks = 4 AND (rows < expected / 2 OR rows > expected * 2)"""
