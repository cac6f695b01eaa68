"""Seeded synthetic feeds: independent of partitioning, keys resolve."""

import datetime as dt

from pyspark.sql import functions as F

from retailstar.operators.merge import staging_like
from retailstar.schemas import CUSTOMERS, DIM_PRODUCT, ORDER_ITEMS, ORDERS, PRODUCTS
from retailstar.sources import generate as g

D = dt.date(2026, 1, 5)
T = dt.datetime(2026, 1, 5, 2, 0)


def test_same_rows_whatever_the_partitioning(spark):
    one = sorted(map(tuple, g.generate_order_items(spark, 50, 10, 7, D, T).coalesce(1).collect()))
    seven = sorted(map(tuple, g.generate_order_items(spark, 50, 10, 7, D, T).repartition(7).collect()))
    assert one == seven
    other_seed = sorted(map(tuple, g.generate_order_items(spark, 50, 10, 8, D, T).collect()))
    assert other_seed != one


def test_schemas_ranges_and_foreign_keys(spark):
    customers = g.generate_customers(spark, 100, 1, D, T)
    products = g.generate_products(spark, 50, 1, D, T)
    orders = g.generate_orders(spark, 200, 100, 1, D, T)
    items = g.generate_order_items(spark, 200, 50, 1, D, T)
    for df, spec in ((customers, CUSTOMERS), (products, PRODUCTS), (orders, ORDERS), (items, ORDER_ITEMS)):
        assert df.columns == spec.table_schema.fieldNames()
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    assert items.join(products, "product_id", "left_anti").count() == 0
    assert items.join(orders, "order_id", "left_anti").count() == 0
    n_items = items.count()
    assert 200 <= n_items <= 800
    p = products.agg(F.min("product_weight_g"), F.max("product_weight_g")).first()
    assert 100 <= p[0] and p[1] <= 5000
    i = items.agg(F.min("price"), F.max("price"), F.min("freight_value"), F.max("freight_value")).first()
    assert 10 <= i[0] and i[1] <= 200 and 5 <= i[2] and i[3] <= 50
    assert customers.where(F.length("customer_zip_code_prefix") != 5).count() == 0
    shares = {r.order_status: r["count"] for r in orders.groupBy("order_status").count().collect()}
    assert set(shares) <= {"delivered", "shipped", "canceled"}


def test_staging_like_is_empty_and_typed(spark):
    df = staging_like(spark, DIM_PRODUCT, "stg_dim_product")
    assert df.count() == 0 and df.schema == DIM_PRODUCT.schema
    assert spark.table("stg_dim_product").columns == DIM_PRODUCT.column_names
