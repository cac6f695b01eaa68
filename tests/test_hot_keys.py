"""Joins split the partition of a hot key when lookups are too big to broadcast."""

import pytest
from pyspark.sql import functions as F

from retailstar.operators.enrich import with_category, with_state
from retailstar.schemas import CUSTOMERS, PRODUCTS

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.mark.parametrize("add, spec, key", [(with_category, PRODUCTS, "product_id"), (with_state, CUSTOMERS, "customer_id")])
def test_hot_key_is_split(spark, tmp_path, add, spec, key):
    lookup = spark.range(500).select(*[
        (F.concat(F.lit("k"), "id") if f.name == key else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spec.table_schema])
    lines = spark.range(0, 40_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, "k7").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias(key),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    lookup.write.parquet(f"{tmp_path}/lookup")
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        joined = add(lines, spark.read.parquet(f"{tmp_path}/lookup"))
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
