"""Inputs shared by the reporting jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import status_key
from retailstar.operators.fact import first_loaded_lines
from retailstar.sources import tables


def fact_lines(spark: SparkSession, root: str, through=None) -> DataFrame:
    """Order lines as first loaded, from the order and item feeds under ``root``."""
    return first_loaded_lines(tables.orders(spark, root), tables.order_items(spark, root),
                              through=through)


def is_status(name: str) -> Column:
    """Normalized status equals ``name``; NULL status counts as false."""
    return F.coalesce(status_key("order_status") == F.lit(name), F.lit(False))
