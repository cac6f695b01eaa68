"""Seeded synthetic feeds of any size, for trials and tests of the pipeline.

Rows are column expressions over ``spark.range``: every random choice is a
hash of (seed, field, row id), so the output does not depend on the number
of partitions or executors, and child feeds point at their parents by
applying the parent's id expression to a hashed index (no join).  Items are
generated per order with ``explode(sequence(1, n))``.

Let ``h`` be the first 8 hex digits of ``md5("<seed>:<field>:<row id>")`` as a
BIGINT; ids are the full digest cut 8-4-4-4-12 like a UUID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Product categories of the generated catalogue.
CATEGORIES = ["toys", "electronics", "furniture", "sports", "health_beauty"]
# A short list of our own for generated addresses.
CITIES = ["Alvorada", "Belmonte", "Campo Verde", "Dourados", "Esteio", "Formosa", "Guarapari", "Ilheus"]
STATES = ["SP", "RJ", "MG", "RS", "PR", "BA", "SC", "GO"]
SPAN_SECONDS = 30 * 86400


def _key(seed: int, field: str, row: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string")))


def hashed(seed: int, field: str, row: Column) -> Column:
    """A non-negative BIGINT drawn from (seed, field, row id)."""
    return F.conv(F.substring(_key(seed, field, row), 1, 8), 16, 10).cast("bigint")


def uuid_of(seed: int, field: str, row: Column) -> Column:
    """A UUID-shaped id drawn from (seed, field, row id)."""
    k = _key(seed, field, row)
    return F.concat_ws("-", F.substring(k, 1, 8), F.substring(k, 9, 4), F.substring(k, 13, 4),
                       F.substring(k, 17, 4), F.substring(k, 21, 12))


def _pick(values: list[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h % len(values) + 1).cast("int"))


def _uniform(h: Column, lo_hundredths: int, hi_hundredths: int) -> Column:
    return ((F.lit(lo_hundredths) + h % (hi_hundredths - lo_hundredths + 1)) / 100.0).cast("double")


def _landing(run_date: dt.date, landed_at: dt.datetime) -> list[Column]:
    return [F.lit(run_date).cast("date").alias("ingest_date"),
            F.lit(landed_at).cast("timestamp_ntz").alias("landed_at")]


def generate_customers(spark: SparkSession, n: int, seed: int, run_date: dt.date,
                       landed_at: dt.datetime) -> DataFrame:
    """``n`` customers: account and person ids, postcode, city and state."""
    i = F.col("id")
    return spark.range(n).select(
        uuid_of(seed, "customer", i).alias("customer_id"),
        uuid_of(seed, "person", i).alias("customer_unique_id"),
        F.lpad((hashed(seed, "zip", i) % 100000).cast("string"), 5, "0").alias("customer_zip_code_prefix"),
        _pick(CITIES, hashed(seed, "city", i)).alias("customer_city"),
        _pick(STATES, hashed(seed, "state", i)).alias("customer_state"),
        *_landing(run_date, landed_at))


def generate_products(spark: SparkSession, n: int, seed: int, run_date: dt.date,
                      landed_at: dt.datetime) -> DataFrame:
    """``n`` products in five categories, 100–5000 g, sides of 10–100 cm."""
    i = F.col("id")
    return spark.range(n).select(
        uuid_of(seed, "product", i).alias("product_id"),
        _pick(CATEGORIES, hashed(seed, "category", i)).alias("product_category_name"),
        _uniform(hashed(seed, "weight", i), 10000, 500000).alias("product_weight_g"),
        _uniform(hashed(seed, "length", i), 1000, 10000).alias("product_length_cm"),
        _uniform(hashed(seed, "height", i), 1000, 10000).alias("product_height_cm"),
        _uniform(hashed(seed, "width", i), 1000, 10000).alias("product_width_cm"),
        *_landing(run_date, landed_at))


def generate_orders(spark: SparkSession, n: int, n_customers: int, seed: int, run_date: dt.date,
                    landed_at: dt.datetime) -> DataFrame:
    """``n`` orders by existing customers over the 30 days before
    ``landed_at``: 80% delivered, 10% shipped, 10% canceled."""
    i = F.col("id")
    buyer = hashed(seed, "buyer", i) % n_customers
    w = hashed(seed, "status", i) % 10
    status = F.when(w < 8, "delivered").when(w < 9, "shipped").otherwise("canceled")
    ts = F.timestamp_add("SECOND", -(hashed(seed, "time", i) % SPAN_SECONDS),
                         F.lit(landed_at).cast("timestamp_ntz"))
    return spark.range(n).select(
        uuid_of(seed, "order", i).alias("order_id"),
        uuid_of(seed, "customer", buyer).alias("customer_id"),
        status.alias("order_status"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss").alias("order_purchase_timestamp"),
        *_landing(run_date, landed_at))


def generate_order_items(spark: SparkSession, n_orders: int, n_products: int, seed: int,
                         run_date: dt.date, landed_at: dt.datetime) -> DataFrame:
    """1–4 items per generated order, each an existing product, a new seller
    id, price 10–200 and freight 5–50."""
    i = F.col("id")
    per_order = spark.range(n_orders).select(
        i, uuid_of(seed, "order", i).alias("order_id"),
        F.explode(F.sequence(F.lit(1), (hashed(seed, "n_items", i) % 4 + 1).cast("int"))).alias("pos"))
    line = F.col("id") * 4 + F.col("pos")
    return per_order.select(
        "order_id",
        F.concat_ws("_", "order_id", F.col("pos").cast("string")).alias("order_item_id"),
        uuid_of(seed, "product", hashed(seed, "item_product", line) % n_products).alias("product_id"),
        uuid_of(seed, "seller", line).alias("seller_id"),
        _uniform(hashed(seed, "price", line), 1000, 20000).alias("price"),
        _uniform(hashed(seed, "freight", line), 500, 5000).alias("freight_value"),
        *_landing(run_date, landed_at))
