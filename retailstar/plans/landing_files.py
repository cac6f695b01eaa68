"""The warehouse straight from landed JSON Lines text, and where each line went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.operators.dedup import first_per_key
from retailstar.operators.enrich import exchanged
from retailstar.operators.merge import rejection_reason
from retailstar.plans.landed import WELL_FORMED_SQL, feed_sql
from retailstar.plans.warehouse import (VALID_CUSTOMER_SQL, VALID_FACT_SQL, VALID_PRODUCT_SQL,
                                        WAREHOUSE_DIM_CUSTOMER_SQL, WAREHOUSE_DIM_PRODUCT_SQL,
                                        WAREHOUSE_FACT_ORDER_ITEMS_SQL, load_feeds, warehouse_at)
from retailstar.schemas import (CUSTOMERS, DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER_ITEMS, FEEDS, ORDER_ITEMS,
                                ORDERS, PRODUCTS, FeedSpec, TableSpec)
from retailstar.session import scratch_path
from retailstar.sources import feed_lines as fl
from retailstar.sources import tables

POSITION = ["file_name", "line_no"]


def _landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "landing_lines").select(*POSITION, "feed", "ingest_date", "line")


def _typed_feeds(spark: SparkSession, lines: DataFrame) -> dict[str, DataFrame]:
    """The well-formed lines as feed rows, written once as Parquet so that
    later steps don't parse text again."""
    out = {}
    folder = scratch_path(spark, "typed_lines")
    for spec in FEEDS:
        rows = fl.feed_rows(lines, spec)
        rows.write.parquet(f"{folder}/{spec.file}")
        out[spec.table] = spark.read.schema(rows.schema).parquet(f"{folder}/{spec.file}")
    return out


def rebuild_warehouse_from_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every run date of the landed files into the warehouse and return
    one row per order line with its customer's and product's current values.

    Malformed lines are listed in ``<warehouse>/malformed_lines``, rejected
    rows in the warehouse's quarantine.  On a warehouse that already holds
    some run dates, only later ones are loaded, so a stopped rebuild resumes
    where it was.
    """
    lines = _landing_lines(spark, root)
    wh = warehouse_at(spark, warehouse)
    wh.create()
    (fl.malformed(lines).hint("rebalance", "ingest_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("ingest_date").parquet(wh.path("malformed_lines")))
    published = wh.published()
    new = lines if published is None else lines.where(F.col("ingest_date") > F.lit(published))
    load_feeds(wh, _typed_feeds(spark, new))
    state = wh.tables()
    wide = (state["fact_order_items"].join(exchanged(state["dim_customer"]), "customer_id", "left")
            .join(exchanged(state["dim_product"]), "product_id", "left"))
    return wide.select(*FACT_ORDER_ITEMS.column_names, *CUSTOMERS.field_names[1:],
                       "product_category_name", "product_weight_g")


def _survivors(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """One line per key and run date: the first sorted on the other fields,
    then on its place."""
    others = [c for c in spec.field_names if c != spec.key]
    return first_per_key(rows.select(spec.key, "ingest_date", *others, *POSITION), [spec.key, "ingest_date"])


def _loaded(spec: TableSpec) -> Column:
    """What the warehouse does with a staged row: reject it, know its key from
    an earlier run date, or insert it."""
    first = F.min(F.when(F.col("_valid"), F.col("ingest_date"))).over(Window.partitionBy(spec.key))
    return (F.when(~F.col("_valid"), "rejected").when(F.col("ingest_date") > first, "known").otherwise("inserted"))


def trace_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its outcome: 'malformed'; 'repeat' of another
    line of its key and run date; for orders 'joined' or 'no_items'; for
    other feeds 'no_order', 'rejected', 'known' or 'inserted'."""
    lines = _landing_lines(spark, root)
    feeds = _typed_feeds(spark, lines)
    outcomes = []
    for spec, table in ((CUSTOMERS, DIM_CUSTOMER), (PRODUCTS, DIM_PRODUCT)):
        staged = _survivors(feeds[spec.table], spec).withColumn("_valid", rejection_reason(table).isNull())
        outcomes.append(staged.select(*POSITION, _loaded(table).alias("outcome")))

    # Items without an order id join nothing; their line numbers spread them
    # over the tasks of the join.
    items = _survivors(feeds[ORDER_ITEMS.table], ORDER_ITEMS).withColumn(
        "_spread", F.when(F.col("order_id").isNull(), F.col("line_no")).otherwise(0))
    orders = _survivors(feeds[ORDERS.table], ORDERS).select(
        "order_id", "ingest_date", F.lit(0).cast("bigint").alias("_spread"), "customer_id", "order_status",
        F.struct(*POSITION).alias("order_line"))
    both = items.join(orders, ["order_id", "ingest_date", "_spread"], "full")
    both = both.withColumn("_valid", F.col("order_line").isNotNull() & rejection_reason(FACT_ORDER_ITEMS).isNull())
    item = F.when(F.col("order_line").isNull(), "no_order").otherwise(_loaded(FACT_ORDER_ITEMS))
    order = F.when(F.col("line_no").isNull(), "no_items").otherwise("joined")
    # One joined row tells the fate of its item line and of its order line.
    fates = both.select(F.struct(*POSITION, item.alias("outcome")).alias("item"),
                        F.struct("order_line.*", order.alias("outcome")).alias("order"))
    outcomes.append(fates.select(F.inline(F.array("item", "order"))).where(F.col("line_no").isNotNull()).distinct())

    judged = fl.parsed(lines).select(*POSITION, "feed", "ingest_date", "well_formed")
    return judged.join(reduce(DataFrame.unionByName, outcomes), POSITION, "left").select(
        *POSITION, "feed", "ingest_date",
        F.when(~F.col("well_formed"), "malformed").otherwise(F.coalesce("outcome", F.lit("repeat"))).alias("outcome"))


# Reference SQL: the feeds as the landed text holds them.
LANDED_FEEDS_SQL = r"""landed AS (
  SELECT file_name, line_no, feed, ingest_date, trim(line, E' \t\r\n') AS line FROM landing_lines),
readable AS MATERIALIZED (SELECT * FROM landed WHERE """ + WELL_FORMED_SQL + """),
""" + ",\n".join(f"{s.table} AS (SELECT *, NULL AS landed_at FROM ({feed_sql(s, 'readable')}))" for s in FEEDS)

REBUILD_WAREHOUSE_FROM_FILES_SQL = f"""
WITH {LANDED_FEEDS_SQL}
SELECT f.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       p.product_category_name, p.product_weight_g
FROM ({WAREHOUSE_FACT_ORDER_ITEMS_SQL}) f
LEFT JOIN ({WAREHOUSE_DIM_CUSTOMER_SQL}) c ON f.customer_id = c.customer_id
LEFT JOIN ({WAREHOUSE_DIM_PRODUCT_SQL}) p ON f.product_id = p.product_id"""


def _ranked_sql(spec: FeedSpec) -> str:
    order = ", ".join(f"{c} NULLS LAST" for c in spec.field_names if c != spec.key)
    return (f"SELECT *, row_number() OVER (PARTITION BY {spec.key}, ingest_date ORDER BY {order}, file_name, line_no) "
            f"AS place FROM {spec.table}")


def _fate_sql(rows: str, key: str, valid: str) -> str:
    return f"""
SELECT file_name, line_no, CASE WHEN NOT ok THEN 'rejected'
       WHEN ingest_date > min(ingest_date) FILTER (WHERE ok) OVER (PARTITION BY {key}) THEN 'known'
       ELSE 'inserted' END AS outcome
FROM (SELECT *, {valid} AS ok FROM ({rows}))"""


TRACE_LANDED_LINES_SQL = f"""
WITH {LANDED_FEEDS_SQL},
o AS (SELECT * FROM ({_ranked_sql(ORDERS)}) WHERE place = 1),
i AS (SELECT * FROM ({_ranked_sql(ORDER_ITEMS)}) WHERE place = 1),
fates AS (
  {_fate_sql(f"SELECT * FROM ({_ranked_sql(CUSTOMERS)}) WHERE place = 1", "customer_id", VALID_CUSTOMER_SQL)}
  UNION ALL {_fate_sql(f"SELECT * FROM ({_ranked_sql(PRODUCTS)}) WHERE place = 1", "product_id", VALID_PRODUCT_SQL)}
  UNION ALL {_fate_sql("SELECT i.*, o.customer_id, o.order_status FROM i JOIN o ON i.order_id = o.order_id AND "
                       "i.ingest_date = o.ingest_date", "order_item_id", VALID_FACT_SQL)}
  UNION ALL SELECT file_name, line_no, 'no_order' FROM i WHERE NOT EXISTS (
    SELECT 1 FROM o WHERE o.order_id = i.order_id AND o.ingest_date = i.ingest_date)
  UNION ALL SELECT file_name, line_no, CASE WHEN EXISTS (
    SELECT 1 FROM i WHERE o.order_id = i.order_id AND o.ingest_date = i.ingest_date) THEN 'joined' ELSE 'no_items' END
  FROM o)
SELECT l.file_name, l.line_no, l.feed, l.ingest_date,
       CASE WHEN NOT {WELL_FORMED_SQL} THEN 'malformed' ELSE coalesce(f.outcome, 'repeat') END AS outcome
FROM landed l LEFT JOIN fates f ON l.file_name = f.file_name AND l.line_no = f.line_no"""
