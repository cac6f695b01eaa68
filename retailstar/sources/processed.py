"""The processed layer: one run date's dimensions and fact as Parquet.

Each daily batch replaces the processed tables whole (static overwrite), so
the layer always holds exactly one batch; the fact is partitioned by ``dt``,
its order date as text, with undated rows in the default partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from retailstar.operators.merge import conform
from retailstar.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER_ITEMS, TableSpec

FACT_WITH_DT = StructType(FACT_ORDER_ITEMS.schema.fields + [StructField("dt", StringType(), True)])


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str = "dt") -> None:
    """Replace a Parquet table with one folder per value of ``column``.

    Rows are rebalanced on the partition column first, so each value's rows
    are written by few tasks (few files) while adaptive execution splits a
    value that holds a large share of the rows across several tasks.
    """
    (df.hint("rebalance", column).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(column).parquet(path))


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Read a processed table back; with ``spec``, conform it to the
    warehouse columns by name (the staging step of a load)."""
    df = spark.read.parquet(path)
    return conform(df, spec) if spec is not None else df


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed fact with ``dt`` kept as text."""
    return spark.read.schema(FACT_WITH_DT).parquet(path)


def write_batch(spark: SparkSession, out: str, dim_customer: DataFrame, dim_product: DataFrame,
                fact: DataFrame) -> dict[str, str]:
    """Write the three processed tables of a run under ``out``."""
    paths = {name: f"{out}/{name}" for name in ("dim_customer", "dim_product", "fact_order_items")}
    write_table(dim_customer, paths["dim_customer"])
    write_table(dim_product, paths["dim_product"])
    write_partitioned(fact, paths["fact_order_items"])
    return paths


def stage(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Bulk-load a processed batch as staging DataFrames conformed to the
    warehouse tables (the ``dt`` folder column is dropped)."""
    return {
        "dim_customer": read_table(spark, f"{out}/dim_customer", DIM_CUSTOMER),
        "dim_product": read_table(spark, f"{out}/dim_product", DIM_PRODUCT),
        "fact_order_items": conform(read_fact(spark, f"{out}/fact_order_items"), FACT_ORDER_ITEMS),
    }
