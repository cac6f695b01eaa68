"""Feed tables built by tests."""

import datetime as dt
import os
import random

from retailstar.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def data_dir() -> str:
    """The folder that holds the test tables."""
    return os.environ["TEST_DATA_DIR"]


def write_feeds(spark, root, customers=(), products=(), orders=(), items=()):
    for spec, rows in ((CUSTOMERS, customers), (PRODUCTS, products), (ORDERS, orders), (ORDER_ITEMS, items)):
        spark.createDataFrame(list(rows), spec.table_schema).write.mode("overwrite").parquet(
            f"{root}/{spec.table}.parquet")
    return root


def write_signal_feeds(spark, root, n_orders=600, seed=5):
    """Made-up orders where expensive orders placed at night are canceled:
    a signal a cancellation model should find."""
    rnd = random.Random(seed)
    day = dt.date(2026, 1, 5)
    landed = dt.datetime(2026, 1, 5, 1)
    customers = [(f"c{i}", f"u{i}", "01234", "City", "SP", day, landed) for i in range(50)]
    products = [(f"p{i}", "toys", 100.0, 10.0, 10.0, 10.0, day, landed) for i in range(10)]
    orders, items = [], []
    for i in range(n_orders):
        hour = rnd.randrange(24)
        price = rnd.uniform(10, 200)
        canceled = (hour < 6 and price > 100) or rnd.random() < 0.03
        ts = dt.datetime(2026, 1, 1) + dt.timedelta(days=i * 60 // n_orders, hours=hour)
        orders.append((f"o{i}", f"c{i % 50}", "canceled" if canceled else "delivered",
                       ts.isoformat(), day, landed))
        items.append((f"o{i}", f"o{i}_1", f"p{i % 10}", "s1", round(price, 2), 5.0, day, landed))
    return write_feeds(spark, root, customers, products, orders, items)
