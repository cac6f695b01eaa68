"""Shuffled training shards by a two-pass external shuffle.

A corpus too large for memory is shuffled in two passes.  The first scatters
records uniformly over buckets that each fit in one task's memory; the second
applies a Fisher-Yates shuffle to every bucket and writes it.  Records take
consecutive positions through the shuffled buckets and are dealt to the shards
in turn, so shard sizes differ by one record at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.text import documents, utf8_size
from retailstar.session import scratch_path

BUCKET_BYTES = 32 << 20


def _bucket_shuffler(seed: int, n_shards: int, columns: list[str]):
    def shuffle(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        number, start = key[0].as_py(), bucket["_start"][0].as_py()
        # Rows arrive in any order after an exchange; fix the order first so
        # that a rerun of a lost task repeats the same shuffle.
        bucket = bucket.sort_by([("_rank", "ascending"), ("_tie", "ascending")])
        order = np.random.default_rng([seed, number]).permutation(bucket.num_rows)
        position = np.arange(bucket.num_rows, dtype=np.int64) + start
        out = bucket.select(columns).take(pa.array(order))
        return (out.append_column("shard", pa.array((position % n_shards).astype(np.int32)))
                .append_column("slot", pa.array(position // n_shards)))
    return shuffle


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 17, key: str = "doc_id",
                        text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot`` in that shard.

    Slots count from 0 without gaps and shards differ by one row at most.
    Rows with a NULL key or text and repeated rows are records like any other;
    existing columns named shard or slot are replaced.  An empty table gives
    an empty result.
    """
    docs = docs.drop("shard", "slot")
    digest = F.xxhash64(F.col(key), F.col(text))
    total = docs.agg(F.sum(utf8_size(F.col(text)) + 64)).first()[0] or 0
    n_buckets = max(1, math.ceil(total / bucket_bytes))
    bucket = F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(n_buckets)).cast("int")
    # One row per bucket, so this unpartitioned window stays small.
    starts = (docs.groupBy(bucket.alias("_bucket")).count()
              .select("_bucket", (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_start")))
    rows = (docs.withColumns({"_bucket": bucket, "_rank": digest, "_tie": F.hash(*docs.columns)})
            .join(starts, "_bucket"))
    out = T.StructType(docs.schema.fields + [T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return rows.groupBy("_bucket").applyInArrow(_bucket_shuffler(seed, n_shards, docs.columns), out)


def write_shards(shards: DataFrame, path: str) -> None:
    """One folder per shard; each file holds its rows in slot order."""
    shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str, n_shards: int = 8) -> DataFrame:
    """Write the documents as shuffled shards and list where each one went.

    Row counts of the shards are at most one apart (``law`` is ``rows``).
    ``size`` is the text's UTF-8 bytes plus one; ``text_crc32`` is taken from
    the written shard.
    """
    path = f"{scratch_path(spark, 'shards')}/documents"
    write_shards(shuffle_into_shards(documents(spark, root).select("doc_id", "text"), n_shards), path)
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path).select(
        "doc_id", (utf8_size(F.col("text")) + 1).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
