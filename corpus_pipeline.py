"""From raw documents to shuffled training shards, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of input tables.  Stages are written as Parquet and read back, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm import mixing, near_duplicates, quality_rules, shards, templates
from retailstar.llm.text import documents, written
from retailstar.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base test or a learned quality rule."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_duplicates.first_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return templates.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources meet their target weights."""
    return mixing.mixed_corpus(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return shards.shuffle_into_shards(docs, 8)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table.

    NULL and blank texts fail the first stage.  Of repeated rows and near copies
    the first document stays.  Scarce sources may come several times in the mix.
    Columns are those of the documents, with the shard and slot added at the
    end; an empty table gives an empty result, and without labels or benchmark
    items nothing is learned or searched for.
    """
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
