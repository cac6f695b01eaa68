"""The order-line fact: items joined to their orders, per run date.

Each run date is its own batch.  Within a run date, orders keep one row per
``order_id`` and items one row per ``order_item_id`` (the first sorted on the
other feed columns, NULLs last), and items inner-join the orders of the same
run date on a non-NULL ``order_id``: orphans, orders without items and items
whose order landed on another date drop out, canceled orders stay.

Across run dates the warehouse inserts an order line once and never updates
it, so the cumulative fact keeps, per ``order_item_id``, the row from the
first run date that produced it ("order lines as first loaded").

Plan shape: orders are reduced by a partial aggregate keyed on (key, run date),
items are dealt by their key and reduced there; the join is keyed on (order_id,
run date), so the order side is already partitioned for it; the first-loaded
pick is another aggregate on ``order_item_id``.  Ids travel in their short form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions import full_id, order_date, parse_purchase_time, partition_text, short_id
from retailstar.operators.dedup import first_per_key
from retailstar.schemas import FACT_ORDER_ITEMS, ORDER_FIELDS, ORDER_ITEM_FIELDS

ORDER_COLUMNS = [n for n, _ in ORDER_FIELDS]
ITEM_COLUMNS = [n for n, _ in ORDER_ITEM_FIELDS]

# Fact columns with the purchase time still as landed text.
LINE_COLUMNS = ["order_item_id", "order_id", "customer_id", "product_id", "seller_id",
                "order_purchase_timestamp", "price", "freight_value", "order_status"]
LINE_IDS = [c for c in LINE_COLUMNS if c.endswith("_id")]


def _with_ids(df: DataFrame, form) -> DataFrame:
    """``df`` with every id in another form."""
    return df.withColumns({c: form(c) for c in df.columns if c in LINE_IDS})


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One order row per (order_id, run date), ids in short form.  Rows that
    differ only in their landing time are alike."""
    rows = orders.select(*ORDER_COLUMNS, "ingest_date").withColumn("order_id", short_id("order_id"))
    return first_per_key(rows, ["order_id", "ingest_date"]).withColumn("customer_id", short_id("customer_id"))


def dedup_items(items: DataFrame) -> DataFrame:
    """One item row per (order_item_id, run date), ids in short form.

    Rows are reduced after they are dealt by item: reducing them before as well
    would sort every landed row once more.  All repeats of one item meet in one
    task.
    """
    rows = _with_ids(items.select(*ITEM_COLUMNS, "ingest_date"), short_id).repartition("order_item_id")
    # The first row is the first by the ids' text.
    texts = {c: full_id(c) for c in LINE_IDS if c in ITEM_COLUMNS and c != "order_item_id"}
    first = first_per_key(rows.withColumns(texts), ["order_item_id", "ingest_date"])
    return first.withColumns({c: short_id(c) for c in texts})


def _short_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``lines_per_run_date`` with ids in short form."""
    o = dedup_orders(orders).select(
        "order_id", "ingest_date", "customer_id", "order_status", "order_purchase_timestamp")
    i = dedup_items(items).select(
        "order_id", "ingest_date", "order_item_id", "product_id", "seller_id",
        "price", "freight_value")
    joined = i.join(o, ["order_id", "ingest_date"], "inner")
    return joined.select("ingest_date", *LINE_COLUMNS)


def lines_per_run_date(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines of every run date: deduplicated items joined to the
    deduplicated orders of the same run date.  Purchase time stays text."""
    return _with_ids(_short_lines(orders, items), full_id)


def lines_by_item(orders: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """``lines_per_run_date`` dealt by ``order_item_id``, whose short form is
    the column ``key``: steps per item that use it need no further exchange."""
    lines = _short_lines(orders, items).repartition("order_item_id")
    return _with_ids(lines.withColumn(key, F.col("order_item_id")), full_id)


def lines_with_first(orders: DataFrame, items: DataFrame, others: DataFrame, parts: int) -> DataFrame:
    """The fact rows of every run date with ``ingest_date`` and ``first``: whether
    no earlier run date has a line of the same item.

    ``others`` are rows of further run dates that count as well; of rows that
    only stand for their item, ``order_item_id`` and ``ingest_date`` are enough.
    Rows are dealt by item into ``parts`` parts.
    """
    lines = _short_lines(orders, items).withColumn(
        "order_purchase_timestamp", parse_purchase_time("order_purchase_timestamp"))
    lines = lines.unionByName(_with_ids(others, short_id), allowMissingColumns=True).repartition(parts, "order_item_id")
    earliest = F.min("ingest_date").over(Window.partitionBy("order_item_id"))
    lines = _with_ids(lines.withColumn("first", F.col("ingest_date") == earliest), full_id)
    return lines.withColumn("order_date_id", order_date("order_purchase_timestamp")).select(
        *FACT_ORDER_ITEMS.column_names, "first", "ingest_date")


def with_purchase_time(lines: DataFrame, name: str = "order_purchase_timestamp") -> DataFrame:
    """Replace the purchase-time text with the parsed time and add its date."""
    return (lines.withColumn(name, parse_purchase_time("order_purchase_timestamp"))
            .withColumn("order_date_id", order_date(name)))


def fact_columns(lines: DataFrame, extra=()) -> DataFrame:
    """Parse the purchase time and order the columns as the fact table."""
    parsed = with_purchase_time(lines)
    return parsed.select(*extra, *FACT_ORDER_ITEMS.column_names)


def first_loaded_lines(orders: DataFrame, items: DataFrame,
                       through=None) -> DataFrame:
    """The cumulative fact: per ``order_item_id`` the row of the first run
    date that produced it, with ``load_date`` (that run date) and the fact
    columns; purchase time parsed to UTC wall time.

    ``through`` limits the run dates considered.
    """
    if through is not None:
        d = F.lit(through).cast("date")
        orders = orders.where(F.col("ingest_date") <= d)
        items = items.where(F.col("ingest_date") <= d)
    lines = _short_lines(orders, items)
    lines = lines.withColumn("order_purchase_timestamp", parse_purchase_time("order_purchase_timestamp"))
    # A line has one row per run date, so every column's pick is of the same
    # row; columns picked one by one are not shuffled for reports without them.
    first = lines.groupBy("order_item_id").agg(
        F.min("ingest_date").alias("load_date"),
        *[F.min_by(c, "ingest_date").alias(c) for c in LINE_COLUMNS if c != "order_item_id"])
    return _with_ids(first, full_id).withColumn("order_date_id", order_date("order_purchase_timestamp")).select(
        "load_date", *FACT_ORDER_ITEMS.column_names)


def run_date_fact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One run date's processed fact with its ``dt`` partition text (NULL when
    the purchase time is unreadable).  Callers pass that date's feeds."""
    lines = lines_per_run_date(orders, items).drop("ingest_date")
    fact = fact_columns(lines)
    return fact.withColumn("dt", partition_text("order_date_id"))


# Reference SQL (DuckDB dialect) for the same computations, used by the tests
# to check the Spark plans.  Tables are views named as the feed tables.

PURCHASE_TIME_SQL = (
    r"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?') "
    r"THEN timezone('UTC', try_cast(CASE WHEN regexp_matches({t}, '(Z|[+-]\d{{2}}:\d{{2}})$') "
    r"THEN {t} ELSE {t} || '+00:00' END AS TIMESTAMPTZ)) END"
)

DEDUP_ORDERS_SQL = """
o AS (
  SELECT order_id, ingest_date, customer_id, order_status, order_purchase_timestamp
  FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id, ingest_date
    ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
             order_purchase_timestamp ASC NULLS LAST, landed_at ASC NULLS LAST) = 1),
i AS (
  SELECT order_id, ingest_date, order_item_id, product_id, seller_id, price, freight_value
  FROM order_item_feed
  QUALIFY row_number() OVER (PARTITION BY order_item_id, ingest_date
    ORDER BY order_id ASC NULLS LAST, product_id ASC NULLS LAST, seller_id ASC NULLS LAST,
             price ASC NULLS LAST, freight_value ASC NULLS LAST, landed_at ASC NULLS LAST) = 1),
lines AS (
  SELECT i.ingest_date, i.order_item_id, i.order_id, o.customer_id, i.product_id, i.seller_id,
         o.order_purchase_timestamp AS purchase_text, i.price, i.freight_value, o.order_status
  FROM i JOIN o ON i.order_id = o.order_id AND i.ingest_date = o.ingest_date)"""

FIRST_LOADED_LINES_SQL = DEDUP_ORDERS_SQL + """,
f0 AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_date) = 1),
f AS (
  SELECT ingest_date AS load_date, order_item_id, order_id, customer_id, product_id, seller_id,
         """ + PURCHASE_TIME_SQL.format(t="purchase_text") + """ AS purchase_time,
         price, freight_value, order_status
  FROM f0)"""
