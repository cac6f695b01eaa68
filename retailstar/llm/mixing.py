"""Mixing sources to target weights on a low-discrepancy schedule.

The mixture is a sequence of equal slots of ``block_words`` words.  Slot ``i``
takes the golden-ratio point ``frac(i * phi)`` and maps it through the
cumulative target shares to a source, so every stretch of the sequence follows
the target weights closely.  A source's slots, ranked, are filled with the
consecutive equal-word blocks of its documents in shuffled order, starting
over when the source is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm.text import documents, word_count, written

GOLDEN = (math.sqrt(5) - 1) / 2
CHUNK = 1 << 16


def target_words(sizes: list[int], weights: tuple[float, ...], max_epochs: int) -> list[float]:
    """Share the words of all sources by weight (repeating over the sources).

    No source is asked for more than ``max_epochs`` times its size; what it
    cannot give is shared among the others by weight until all fit.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > max_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_epochs * sizes[i]) if full else unit * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _running(df: DataFrame, group: str, order: list[str], value: str, chunk: str) -> DataFrame:
    """``before``: the sum of ``value`` over earlier rows of the same group.

    Rows are summed per chunk first, so no task holds a whole group.
    """
    chunks = (df.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(Window.partitionBy(group).orderBy(chunk)) - F.col("_sum"))
              .drop("_sum"))
    inner = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(chunks, [group, chunk])
            .withColumn("before", F.col("_before") + F.sum(value).over(inner) - F.col(value)).drop("_before"))


def schedule(spark: SparkSession, needed: list[int]) -> DataFrame:
    """The slots of the mixture: position ``slot``, source number ``src`` and
    its ``rank`` among the source's slots; source ``i`` gets ``needed[i]``."""
    total = sum(needed)
    edges, edge = [], 0
    for n in needed[:-1]:
        edge += n
        edges.append(edge / total if total else 0.0)
    point = F.col("slot") * F.lit(GOLDEN)
    point = point - F.floor(point)
    src = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= point))
    slots = (spark.range(total).withColumnRenamed("id", "slot")
             .select("slot", src.alias("src"), F.floor(F.col("slot") / CHUNK).alias("chunk"), F.lit(1).alias("one")))
    ranked = _running(slots, "src", ["slot"], "one", "chunk").select("slot", "src", F.col("before").alias("rank"))
    limit = F.element_at(F.array(*map(F.lit, needed)).cast("array<long>"), F.col("src") + 1)
    # The points miss a source's exact share by a few slots: surplus slots are
    # dropped, missing ones close the sequence.
    got = dict(slots.groupBy("src").count().collect())
    rest, end = [], total
    for i, n in enumerate(needed):
        if got.get(i, 0) < n:
            rest.append((end, i, got.get(i, 0), n))
            end += n - got.get(i, 0)
    closing = (spark.createDataFrame(rest, "slot long, src int, lo long, hi long")
               .withColumn("rank", F.explode(F.sequence("lo", F.col("hi") - 1)))
               .select((F.col("slot") + F.col("rank") - F.col("lo")).alias("slot"), "src", "rank"))
    return ranked.where(F.col("rank") < limit).unionByName(closing)


def _placed(docs: DataFrame, weights: tuple[float, ...], max_epochs: int, seed: int) -> tuple[DataFrame, list[float]]:
    """The documents, each at its place in its source's shuffled line of words,
    and the words wanted from every source."""
    spark = docs.sparkSession
    # One row per source: a bounded list.
    sources = sorted(docs.groupBy("source").agg(F.sum("size"), F.count("*")).collect(),
                     key=lambda r: (r[0] is None, r[0] or ""))
    targets = target_words([r[1] for r in sources], weights, max_epochs)
    table = spark.createDataFrame(
        [(i, r[0], r[1], t, math.floor(t + 0.5), max(1, r[2] // CHUNK)) for i, (r, t) in enumerate(zip(sources, targets))],
        "src int, source string, source_size long, target double, wanted long, chunks long")
    order = F.xxhash64("doc_id", F.lit(seed))
    docs = (docs.withColumnRenamed("source", "_source")
            .join(F.broadcast(table), F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
            .withColumn("order", order).withColumn("chunk", F.pmod(F.xxhash64("order"), F.col("chunks"))))
    return _running(docs, "src", ["order", "doc_id"], "size", "chunk"), targets


def scheduled_blocks(placed: DataFrame, targets: list[float], max_epochs: int, block_words: int) -> DataFrame:
    """The mixture itself, in order of ``slot``: ``words`` of a document
    (doc_id, source), the ``part``-th of a slot that several share."""
    # Every pass over a source lays its documents end to end once more; cut
    # that line of words into blocks and stop at the words wanted.
    copies = (placed.where("size > 0")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
              .withColumn("lo", F.col("before") + F.col("epoch") * F.col("source_size"))
              .withColumn("hi", F.least(F.col("lo") + F.col("size"), F.col("wanted")))
              .where("lo < hi"))
    block = F.lit(block_words)
    start = F.greatest("lo", F.col("rank") * block)
    pieces = (copies.withColumn("rank", F.explode(F.sequence(F.floor(F.col("lo") / block), F.floor((F.col("hi") - 1) / block))))
              .select("doc_id", "source", "src", "rank", (start - F.col("rank") * block).alias("part"),
                      (F.least("hi", (F.col("rank") + 1) * block) - start).alias("words")))
    slots = schedule(placed.sparkSession, [math.ceil(math.floor(t + 0.5) / block_words) for t in targets])
    return pieces.join(slots, ["src", "rank"]).select("slot", "part", "source", "doc_id", "words")


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
            block_words: int = 256, seed: int = 29) -> DataFrame:
    """The scheduled blocks of ``docs`` (doc_id, source, size): what to read,
    slot by slot, for every stretch of training to hold the target weights."""
    return scheduled_blocks(*_placed(docs, weights, max_epochs, seed), max_epochs, block_words)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                block_words: int = 256, seed: int = 29) -> DataFrame:
    """How many words the mixture takes from each document.

    ``docs`` has doc_id, source and size (words).  Sources rank by code point,
    NULL last, and take the weights in turn.  Returns one row per (doc_id,
    source): size, source_size, target (words wanted from the source) and
    taken, the words of its scheduled blocks, repeats counted.  Rows that share
    both, NULLs included, count as one document.  Documents without words are
    never taken.
    """
    docs = written(docs.sparkSession, docs.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-documents")
    placed, targets = _placed(docs, weights, max_epochs, seed)
    taken = (scheduled_blocks(placed, targets, max_epochs, block_words).groupBy("doc_id", "source").agg(F.sum("words").alias("taken"))
             .withColumnsRenamed({"doc_id": "_id", "source": "_source"}))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return (placed.join(taken, same, "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mixture takes them: rows left out, kept or repeated.

    A document partly taken at the end of its source's share stays when at
    least half of its words were taken.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    share = mix_sources(sized, **options).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
        F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
    return (docs.join(share.where("_copies > 0"), same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the 5:2:1 mixture of all sources takes from each document."""
    docs = documents(spark, root).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
