"""Jobs over the raw text of landed JSON Lines files (``feed_lines``).

A second source lands the feeds as JSON Lines text; these jobs read it with
the declared feed schemas, set aside the lines that cannot be loaded, infer
what the source actually sends, and run the fact job straight from the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import parse_purchase_time
from retailstar.operators.dedup import first_per_key
from retailstar.operators.fact import PURCHASE_TIME_SQL
from retailstar.plans.batch import run_batch
from retailstar.schemas import CUSTOMERS, FACT_ORDER_ITEMS, ORDER_ITEMS, ORDERS, PRODUCTS
from retailstar.session import scratch_path
from retailstar.sources import feed_lines as fl
from retailstar.sources import tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "feed_lines").select(
        "file_name", "feed", "ingest_date", "line_no", "line")


def read_landed_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed order-item lines of every run date, read with the
    declared schema (prices from numbers or numeric text)."""
    return fl.feed_rows(_lines(spark, root), ORDER_ITEMS)


def read_landed_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed customer lines with the five customer fields as text."""
    return fl.feed_rows(_lines(spark, root), CUSTOMERS)


def read_landed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed order lines with the purchase time kept as text and parsed."""
    rows = fl.feed_rows(_lines(spark, root), ORDERS)
    return rows.select("file_name", "line_no", "ingest_date", "order_id", "customer_id", "order_status",
                       F.col("order_purchase_timestamp").alias("purchase_text"),
                       parse_purchase_time("order_purchase_timestamp").alias("purchase_time"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the reason: ``malformed`` (not one
    JSON object) or ``missing_key`` (the feed's key is missing, null or not
    a JSON string)."""
    p = fl.parsed(lines)
    reason = (F.when(~F.col("well_formed"), F.lit("malformed"))
              .when(~fl.key_is_text(F.col("feed")), F.lit("missing_key")))
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "feed", "ingest_date", "reason", "line")


def quarantine_bad_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every unloadable line, with its reason, to a reject table
    partitioned by run date, and return that table.

    The lines of all run dates are judged, so the whole table is replaced: a
    date whose lines were corrected keeps no old rejects."""
    target = out if out is not None else scratch_path(spark, "rejects")
    bad = bad_lines(_lines(spark, root))
    (bad.hint("rebalance", "ingest_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("ingest_date").parquet(target))
    back = spark.read.schema(bad.schema).parquet(target)
    return back.select("file_name", "line_no", "feed", "ingest_date", "reason", "line")


def infer_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and top-level field of the well-formed lines: in how many
    lines it holds a value, and its type ('string', 'double' when every value
    is a number, 'null' when it only ever holds null)."""
    p = fl.parsed(_lines(spark, root)).where("well_formed").select("feed", "v")
    exploded = p.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
        "feed", F.col("key").alias("field"), F.schema_of_variant("value").alias("t"))
    per = exploded.groupBy("feed", "field").agg(
        F.count(F.when(F.col("t") != "VOID", 1)).alias("lines_present"),
        F.count(F.when(F.col("t").rlike(fl.NUMBER_TYPES), 1)).alias("numbers"))
    kind = (F.when(F.col("lines_present") == 0, "null")
            .when(F.col("numbers") == F.col("lines_present"), "double")
            .otherwise("string"))
    return per.select("feed", "field", "lines_present", kind.alias("inferred_type"))


def fact_from_landed_lines(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The per-run-date fact straight from landed text: well-formed order and
    item lines, repeats removed per key and run date, items joined to the
    same run date's orders.  Malformed lines are written to a reject table."""
    lines = _lines(spark, root)
    target = rejects if rejects is not None else scratch_path(spark, "rejects")
    (fl.malformed(lines).hint("rebalance", "ingest_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("ingest_date").parquet(target))
    orders = fl.feed_rows(lines, ORDERS)
    items = fl.feed_rows(lines, ORDER_ITEMS)
    o = first_per_key(orders.select("order_id", "ingest_date", "customer_id", "order_status",
                                    "order_purchase_timestamp", "file_name", "line_no"),
                      ["order_id", "ingest_date"])
    i = first_per_key(items.select("order_item_id", "ingest_date", "order_id", "product_id", "seller_id",
                                   "price", "freight_value", "file_name", "line_no"),
                      ["order_item_id", "ingest_date"])
    j = i.drop("file_name", "line_no").join(
        o.drop("file_name", "line_no"), ["order_id", "ingest_date"])
    t = parse_purchase_time("order_purchase_timestamp")
    j = j.withColumn("order_purchase_timestamp", t).withColumn(
        "order_date_id", F.to_date("order_purchase_timestamp"))
    return j.select("ingest_date", *FACT_ORDER_ITEMS.column_names)


def batch_from_landed_lines(spark: SparkSession, root: str, run_date=None, out: str | None = None,
                            rejects: str | None = None) -> DataFrame:
    """Run one run date end to end from the text of its landed files
    (``landing_lines``; default the newest): malformed lines go to a reject
    table, both dimensions and the fact are written, and their row counts
    returned."""
    lines = tables.read_table(spark, root, "landing_lines")
    day = run_date if run_date is not None else lines.agg(F.max("ingest_date")).first()[0]
    lines = lines.where(F.col("ingest_date") == F.lit(day).cast("date")).select(
        "file_name", "feed", "ingest_date", "line_no", "line")
    fl.malformed(lines).write.mode("overwrite").parquet(
        f"{rejects if rejects is not None else scratch_path(spark, 'rejects')}/dt={day}")
    feeds = [fl.feed_rows(lines, spec).select(*spec.field_names, "ingest_date")
             for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)]
    return run_batch(spark, *feeds, out if out is not None else scratch_path(spark, "processed"))


# Reference SQL (DuckDB).  A line is well formed when it is valid JSON whose
# top-level value is an object.  DuckDB's validator accepts a trailing comma
# before the closing brace, which JSON does not allow, so that is excluded.
WELL_FORMED_SQL = ("(CASE WHEN line <> '' AND json_valid(line) THEN json_type(line) = 'OBJECT' "
                   r"AND NOT regexp_matches(line, ',\s*\}\s*$') ELSE false END)")


def _text(f: str) -> str:
    return f"CASE WHEN json_type(line, '$.\"{f}\"') = 'VARCHAR' THEN line ->> '$.\"{f}\"' END"


def _number(f: str) -> str:
    return (f"CASE WHEN json_type(line, '$.\"{f}\"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(line ->> '$.\"{f}\"' AS DOUBLE) "
            f"WHEN json_type(line, '$.\"{f}\"') = 'VARCHAR' AND regexp_full_match(line ->> '$.\"{f}\"', "
            r"'\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') "
            f"THEN CAST(trim(line ->> '$.\"{f}\"') AS DOUBLE) END")


def feed_sql(spec, lines: str = "feed_lines") -> str:
    """SQL reading the well-formed lines of one feed from the table ``lines``."""
    cols = ", ".join(
        (_number(n) if str(t) == "DoubleType()" else _text(n)) + f" AS {n}" for n, t in spec.fields)
    return (f"SELECT file_name, line_no, ingest_date, {cols} FROM {lines} "
            f"WHERE feed = '{spec.file}' AND {WELL_FORMED_SQL}")


READ_LANDED_ITEM_LINES_SQL = feed_sql(ORDER_ITEMS)
READ_LANDED_CUSTOMER_LINES_SQL = feed_sql(CUSTOMERS)
READ_LANDED_ORDER_LINES_SQL = ("WITH r AS (" + feed_sql(ORDERS) + ")\n"
                               "SELECT file_name, line_no, ingest_date, order_id, customer_id, order_status, "
                               "order_purchase_timestamp AS purchase_text, "
                               + PURCHASE_TIME_SQL.format(t="order_purchase_timestamp") + " AS purchase_time FROM r")

QUARANTINE_BAD_LINES_SQL = """
SELECT file_name, line_no, feed, ingest_date,
       CASE WHEN NOT """ + WELL_FORMED_SQL + """ THEN 'malformed' ELSE 'missing_key' END AS reason, line
FROM feed_lines
WHERE NOT """ + WELL_FORMED_SQL + """
   OR coalesce(json_type(line, '$."' || CASE feed WHEN 'customers' THEN 'customer_id'
        WHEN 'products' THEN 'product_id' WHEN 'orders' THEN 'order_id'
        ELSE 'order_item_id' END || '"'), 'MISSING') <> 'VARCHAR'"""

INFER_FEED_SCHEMA_SQL = """
WITH ok AS (SELECT feed, line FROM feed_lines WHERE """ + WELL_FORMED_SQL + """),
kv AS (SELECT feed, unnest(json_keys(line)) AS field, line FROM ok),
t AS (SELECT feed, field, json_type(line, '$."' || field || '"') AS ty FROM kv)
SELECT feed, field, count(*) FILTER (WHERE ty <> 'NULL') AS lines_present,
       CASE WHEN count(*) FILTER (WHERE ty <> 'NULL') = 0 THEN 'null'
            WHEN count(*) FILTER (WHERE ty IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'))
                 = count(*) FILTER (WHERE ty <> 'NULL') THEN 'double'
            ELSE 'string' END AS inferred_type
FROM t GROUP BY 1, 2"""

FACT_FROM_LANDED_LINES_SQL = "WITH ro AS (" + feed_sql(ORDERS) + "),\nri AS (" + feed_sql(ORDER_ITEMS) + """),
o AS (SELECT * FROM ro QUALIFY row_number() OVER (PARTITION BY order_id, ingest_date
  ORDER BY customer_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST,
           file_name NULLS LAST, line_no NULLS LAST) = 1),
i AS (SELECT * FROM ri QUALIFY row_number() OVER (PARTITION BY order_item_id, ingest_date
  ORDER BY order_id NULLS LAST, product_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST,
           freight_value NULLS LAST, file_name NULLS LAST, line_no NULLS LAST) = 1),
j AS (
  SELECT i.ingest_date, i.order_item_id, i.order_id, o.customer_id, i.product_id, i.seller_id,
         """ + PURCHASE_TIME_SQL.format(t="o.order_purchase_timestamp") + """ AS order_purchase_timestamp,
         i.price, i.freight_value, o.order_status
  FROM i JOIN o ON i.order_id = o.order_id AND i.ingest_date = o.ingest_date)
SELECT ingest_date, order_item_id, order_id, customer_id, product_id, seller_id, order_purchase_timestamp,
       CAST(order_purchase_timestamp AS DATE) AS order_date_id, price, freight_value, order_status
FROM j"""

BATCH_FROM_LANDED_LINES_SQL = r"""
WITH l AS (
  SELECT feed, trim(line, E' \t\r\n') AS line FROM landing_lines
  WHERE ingest_date = (SELECT max(ingest_date) FROM landing_lines)),
ok AS (SELECT * FROM l WHERE """ + WELL_FORMED_SQL + r"""),
o AS (SELECT DISTINCT line ->> '$.order_id' AS order_id FROM ok WHERE feed = 'orders'),
i AS (
  SELECT line ->> '$.order_item_id' AS item, line ->> '$.order_id' AS order_id FROM ok WHERE feed = 'order_items'
  QUALIFY row_number() OVER (PARTITION BY item ORDER BY order_id NULLS LAST) = 1)
SELECT 'dim_customer' AS table_name, count(DISTINCT coalesce(line ->> '$.customer_id', '')) AS row_count
FROM ok WHERE feed = 'customers'
UNION ALL SELECT 'dim_product', count(DISTINCT coalesce(line ->> '$.product_id', '')) FROM ok WHERE feed = 'products'
UNION ALL SELECT 'fact_order_items', count(*) FROM i JOIN o USING (order_id)"""
