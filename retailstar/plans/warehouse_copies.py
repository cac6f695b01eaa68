"""Upkeep of the warehouse: full copies that keep reads short.

Loads add small files and small changes.  These jobs rewrite the fact by order
date and keep the dimensions' state of chosen days; readers pick up the newest
copy by themselves and add what was loaded later.
"""

from __future__ import annotations

import dataclasses
from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.plans.warehouse import STAGED_CUSTOMERS_SQL, STAGED_PRODUCTS_SQL, loaded_warehouse
from retailstar.schemas import CUSTOMERS, DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER_ITEMS, PRODUCTS
from retailstar.sources import tables
from retailstar.sources.warehouse import Warehouse

LINES_PER_FILE = 2_000_000
# A second copy of the fact, laid out for lookups.
CLUSTERED = dataclasses.replace(FACT_ORDER_ITEMS, name="fact_by_product_and_seller")


def _files_by_date(fact: DataFrame) -> DataFrame:
    """Lines and the files that hold them, per order date."""
    per_file = fact.select("order_date_id", F.input_file_name().alias("file")).groupBy("order_date_id", "file").count()
    return per_file.groupBy("order_date_id").agg(F.sum("count").alias("lines"), F.count(F.lit(1)).alias("files"))


def compact_fact(wh: Warehouse, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """Rewrite the published fact with a folder per order date and as few files
    there as its lines need; report lines and files per date.

    Readers change over when the copy is complete, and keep the old files if
    it never is.  A fact without later loads is left as it is.
    """
    newest, copy, before = wh.published(), wh.newest_copy(FACT_ORDER_ITEMS), _files_by_date(wh.fact())
    if newest is not None and (copy is None or copy.through < newest):
        # One row per date; a date with very many lines is dealt to many tasks.
        files = F.least("files", F.ceil(F.col("lines") / lines_per_file))
        shares = before.select(F.col("order_date_id").alias("_date"), files.alias("_files"))
        rows = wh.fact(with_load_date=True)
        rows = rows.join(F.broadcast(shares), rows.order_date_id.eqNullSafe(shares._date)).drop("_date")
        rows = rows.withColumns({"dt": F.col("order_date_id").cast("string"), "_share": F.pmod(F.xxhash64("order_item_id"), "_files")})
        rows = rows.repartition("dt", "_share").drop("_files", "_share")
        wh.write_copy(FACT_ORDER_ITEMS, rows, newest, partition="dt")
    after = _files_by_date(wh.fact()).toDF("_date", "lines", "files_after")
    return (after.join(before.drop("lines"), F.col("_date").eqNullSafe(F.col("order_date_id")))
            .select("order_date_id", "lines", F.col("files").alias("files_before"), "files_after"))


def compact_fact_partitions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed run date and compact the fact."""
    return compact_fact(loaded_warehouse(spark, root, warehouse, FACT_ORDER_ITEMS))


def dimension_snapshots(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Both dimensions as they stood after each month's last run date, each
    written in full; one row per snapshot date, table and key."""
    wh = loaded_warehouse(spark, root, warehouse, DIM_CUSTOMER, DIM_PRODUCT)
    days = tables.run_dates(spark, root, (CUSTOMERS, PRODUCTS)).groupBy(F.trunc("ingest_date", "month")).agg(F.max("ingest_date"))
    columns = {c: t for spec in (DIM_CUSTOMER, DIM_PRODUCT) for c, t in spec.columns if c != spec.key}
    parts = []
    for day in sorted(r[1] for r in days.collect()):  # a row per month
        for spec in (DIM_CUSTOMER, DIM_PRODUCT):
            rest = [F.col(c) if c in spec.column_names else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
            parts.append(wh.snapshot(spec, day).select(
                F.lit(day).alias("snapshot_date"), F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"), *rest))
    return reduce(DataFrame.unionByName, parts)


def _stripe(lines: DataFrame, column: str, stripes: int) -> F.Column:
    """Which of ``stripes`` ranges of about equally many values a line's value
    lies in; missing values go with the lowest."""
    values = lines.where(F.col(column).isNotNull()).select(column).distinct()
    ends = values.agg(F.min(column), F.max(column)).first()
    # Seven bytes behind what all values have in common, as a number.
    skip = len(commonprefix([(e or "").encode() for e in ends]))
    number = F.conv(F.hex(F.rpad(F.substring(F.encode(F.col(column), "UTF-8"), skip + 1, 7), 7, F.lit(b"\0"))), 16, 10).cast("long")
    cuts = values.agg(F.percentile_approx(number, [i / stripes for i in range(1, stripes)], 10_000)).first()[0] or []
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut < number)), F.lit(0))


def cluster_fact(wh: Warehouse, stripes: int = 8) -> DataFrame:
    """Write a copy of the published fact as a grid of product and seller
    ranges, one file per cell; readers of the copy get it when it is complete."""
    newest, lines = wh.published(), wh.fact(with_load_date=True)
    copy = wh.newest_copy(CLUSTERED)
    if newest is not None and (copy is None or copy.through < newest):
        cell = _stripe(lines, "product_id", stripes) * stripes + _stripe(lines, "seller_id", stripes)
        wh.write_copy(CLUSTERED, lines.withColumn("cell", cell).repartition("cell"), newest, partition="cell")
        copy = wh.newest_copy(CLUSTERED)
    return wh.spark.read.schema(CLUSTERED.schema).parquet(wh.path(copy.folder)) if copy else wh.fact()


def fact_clustered_by_product_and_seller(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Lay out the fact for lookups by product or seller, and measure how many
    of its files a lookup has to read."""
    lines = cluster_fact(loaded_warehouse(spark, root, warehouse, FACT_ORDER_ITEMS))
    parts = []
    for column in ("product_id", "seller_id"):
        # A row per file of the copy.
        files = lines.groupBy(F.input_file_name()).agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()
        value = F.col(column)
        reads = [F.when(value.between(f.lo, f.hi), 1).otherwise(0) for f in files if f.lo is not None]
        values = lines.where(value.isNotNull()).groupBy(column).count().withColumn("reads", reduce(Column.__add__, reads, F.lit(0)))
        parts.append(values.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("lines"), F.count(F.lit(1)).alias("lookup_values"),
                                F.avg("reads").alias("avg_files_read"))
                     .select(F.lit(column).alias("column_name"), "lines", "lookup_values",
                             F.lit(len(files)).cast("long").alias("files"), "avg_files_read"))
    return parts[0].unionByName(parts[1])


DIMENSION_SNAPSHOTS_SQL = "WITH " + STAGED_CUSTOMERS_SQL + "," + STAGED_PRODUCTS_SQL + """,
dates AS (SELECT ingest_date AS d FROM customer_feed UNION SELECT ingest_date FROM product_feed),
snap AS (SELECT max(d) AS snapshot_date FROM dates GROUP BY date_trunc('month', d)),
c AS (SELECT * FROM snap JOIN sc ON sc.ingest_date <= snapshot_date WHERE ok),
p AS (SELECT * FROM snap JOIN sp ON sp.ingest_date <= snapshot_date WHERE ok)
SELECT snapshot_date, 'dim_customer' AS table_name, customer_id AS row_key,
       first({'v': customer_unique_id} ORDER BY ingest_date).v AS customer_unique_id,
       first({'v': customer_zip_code_prefix} ORDER BY ingest_date).v AS customer_zip_code_prefix,
       last({'v': customer_city} ORDER BY ingest_date).v AS customer_city,
       last({'v': customer_state} ORDER BY ingest_date).v AS customer_state,
       NULL::VARCHAR AS product_category_name, NULL::DOUBLE AS product_weight_g, NULL::DOUBLE AS product_length_cm,
       NULL::DOUBLE AS product_height_cm, NULL::DOUBLE AS product_width_cm
FROM c GROUP BY snapshot_date, customer_id
UNION ALL
SELECT snapshot_date, 'dim_product', product_id, NULL, NULL, NULL, NULL,
       last({'v': product_category_name} ORDER BY ingest_date).v, first({'v': product_weight_g} ORDER BY ingest_date).v,
       first({'v': product_length_cm} ORDER BY ingest_date).v, first({'v': product_height_cm} ORDER BY ingest_date).v,
       first({'v': product_width_cm} ORDER BY ingest_date).v
FROM p GROUP BY snapshot_date, product_id"""
