"""Retail marketplace feeds to an analytics-ready star schema, on Spark.

Raw landing feeds (customers, products, orders, order items) arrive as dated
batches.  This package cleans them into a customer dimension, a product
dimension and an order-line fact, merges each batch into a cumulative
warehouse, and answers the reporting questions a retail data team asks of it.

Every job is a Spark DataFrame plan: reads push filters and column pruning to
the scan, repeats are removed with partial (map-side) aggregation so a hot key
never lands whole in one task, and joins are left to the optimizer and to
adaptive execution, which sizes broadcasts and splits skewed partitions at
run time.
"""

__version__ = "0.1.0"
