"""Groups of nodes that are linked directly or through others.

Links are re-tied to the smallest node known so far until nothing changes:
every node ties its larger neighbours to the smallest neighbour it has, then
the same for its smaller ones.  The number of rounds grows with the logarithm
of the longest chain.  The smallest neighbour is a partial aggregate and is
joined back as a lookup, so a node with very many links is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.enrich import exchanged
from retailstar.session import shared_dir


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return (both.where("b > a").join(exchanged(least), "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct())


def _tie_smaller(links: DataFrame) -> DataFrame:
    """``links`` hold the larger node first, as ``_tie_larger`` returns them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(exchanged(least), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for
    every node of the links (two columns) except the smallest of each group.

    Links with a NULL end link nothing.  Every round is checkpointed, so the
    plan stays short and a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        links = _tie_smaller(_tie_larger(links)).checkpoint()
        digest = F.xxhash64("a", "b")
        now = links.agg(F.count("*"), F.bit_xor(digest), F.sum(digest.cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "component")
        before = now
