"""Reading the landed feed tables.

The feeds are Parquet tables named ``<root>/<table>.parquet`` (one folder or
file each).  Readers select only the columns a job needs and filter on the run
date, so the scan prunes columns and pushes the date filter into Parquet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, FeedSpec


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A Parquet table under ``root`` by name."""
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, spec: FeedSpec,
              run_date: dt.date | str | None = None,
              through: dt.date | str | None = None) -> DataFrame:
    """A feed's fields plus ``ingest_date`` and ``landed_at``.

    ``run_date`` keeps one run date; ``through`` keeps run dates up to and
    including it.  Both become Parquet filters.
    """
    df = read_table(spark, root, spec.table).select(
        *spec.field_names, "ingest_date", "landed_at")
    if run_date is not None:
        df = df.where(F.col("ingest_date") == F.lit(run_date).cast("date"))
    if through is not None:
        df = df.where(F.col("ingest_date") <= F.lit(through).cast("date"))
    return df


def customers(spark, root, **kw) -> DataFrame:
    return read_feed(spark, root, CUSTOMERS, **kw)


def products(spark, root, **kw) -> DataFrame:
    return read_feed(spark, root, PRODUCTS, **kw)


def orders(spark, root, **kw) -> DataFrame:
    return read_feed(spark, root, ORDERS, **kw)


def order_items(spark, root, **kw) -> DataFrame:
    return read_feed(spark, root, ORDER_ITEMS, **kw)


def latest_run_date(spark: SparkSession, root: str, spec: FeedSpec = ORDERS) -> dt.date | None:
    """The newest run date landed in a feed.

    A one-column max, answered largely from Parquet statistics.
    """
    row = read_table(spark, root, spec.table).agg(F.max("ingest_date")).first()
    return row[0] if row else None


def run_dates(spark: SparkSession, root: str,
              specs: Iterable[FeedSpec] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)) -> DataFrame:
    """Distinct run dates across the feeds, one row each."""
    parts = [read_table(spark, root, s.table).select("ingest_date") for s in specs]
    return reduce(DataFrame.unionByName, parts).distinct()
