"""Delivering warehouse tables to an external SQL database over JDBC."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deliver(frames: dict[str, DataFrame], url: str, properties: dict[str, str],
            batch_size: int = 10000) -> DataFrame:
    """Write each DataFrame to the same-named table, replacing its content,
    then read back each table's row count from the database.

    Writes run from the executors in parallel, ``batch_size`` rows per
    statement batch; the count is computed by the database.
    """
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    counts = []
    for name, df in frames.items():
        df.write.mode("overwrite").jdbc(url, name, properties=props)
        spark = df.sparkSession
        n = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties=props)
        counts.append(n.select(F.lit(name).alias("table_name"),
                               F.col(n.columns[0]).cast("bigint").alias("rows_delivered")))
    return reduce(lambda a, b: a.unionByName(b), counts)
