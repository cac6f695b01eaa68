"""Rank-based scores over a whole population without sorting it in one task.

``1 + floor(k (r - 1) / n)`` with ``r = 1 +`` the number of members with a
worse value is a function of the value alone.  So instead of a window over
every member (one task, one sort), members are first counted per distinct
value with a partial aggregate; the running count of worse members is a
window over the distinct values only, and the scores are joined back by
value.  Distinct values are bounded by the value's domain (days, order
counts, cents), not by the number of members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def score_table(df: DataFrame, value: str, name: str, buckets: int = 5,
                larger_is_worse: bool = False) -> DataFrame:
    """(value, score) for every distinct ``value``: 1 + floor(buckets *
    (members strictly worse) / n).  NULL values sort as the smallest."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    order = F.col(value).desc_nulls_last() if larger_is_worse else F.col(value).asc_nulls_first()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    return (counts
            .withColumn("_worse", F.coalesce(F.sum("_k").over(w), F.lit(0)))
            .withColumn("_n", F.sum("_k").over(total))
            .select(value, (F.lit(1) + F.floor(F.lit(buckets) * F.col("_worse") / F.col("_n")))
                    .cast("int").alias(name)))


def with_quantile_scores(df: DataFrame, specs: list[tuple[str, str, bool]], buckets: int = 5) -> DataFrame:
    """Add one score column per (value column, score name, larger_is_worse).

    Each score's lookup has one row per distinct value; all lookups are
    joined onto ``df`` by value, so ``df`` is read once per score plus once
    for the result.  Pass a written or checkpointed ``df`` when it is
    expensive to compute.
    """
    out = df
    for value, name, larger_is_worse in specs:
        lookup = score_table(df, value, name, buckets, larger_is_worse).withColumnRenamed(value, "_v")
        out = out.join(lookup, out[value].eqNullSafe(lookup["_v"]), "left").drop("_v")
    return out
