"""Connected components of an edge table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.text import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest of them and itself: its
    larger neighbours only, or its smaller ones and itself."""
    both = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    rows = both.join(least, "a")
    tied = rows.where("b > a").select("b", "root") if larger else rows.select("b", "root").union(rows.select("a", "root"))
    return tied.toDF("a", "b").where("a != b").distinct()


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of the edges (a, b) that is not the smallest itself.

    Each round is written to the shared folder; the number of rounds grows
    with the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    edges = written(spark, edges.select("a", "b").where("a != b").distinct(), name)
    state = None
    while True:
        edges = written(spark, _star(_star(edges, True), False), name)
        # A round that changes nothing keeps the edges, and so their digest.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now
