"""The landing zone: feeds as JSON Lines under their run date.

Layout: ``<raw>/dt=<run date>/<feed>.json``, where ``<feed>.json`` is a
folder of JSON Lines part files written by Spark (a single file landed by
another tool at the same path reads the same way).  Each run date's folder is
written with its own overwrite job, so rerunning a date replaces that date's
files only.  The jobs for different dates are independent and are submitted
concurrently; each one is a distributed write of that date's rows.

Reading takes the declared feed schema by default (no inference pass;
fields match by name, in any order, and unknown fields are ignored).  Pass
``schema=None`` to infer it instead, as for partial test records.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstar.schemas import FeedSpec

DECLARED = object()


def day_path(raw: str, run_date, feed: str) -> str:
    return f"{raw.rstrip('/')}/dt={run_date}/{feed}.json"


def read_jsonl(spark: SparkSession, path: str, schema: StructType | None = None,
               mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON Lines with a declared schema (or inferred when None).

    ``mode`` is the reader's handling of malformed lines: PERMISSIVE gives
    an all-NULL row, DROPMALFORMED skips it, FAILFAST raises.
    """
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_landing_day(spark: SparkSession, raw: str, spec: FeedSpec, run_date,
                     schema=DECLARED, mode: str = "PERMISSIVE") -> DataFrame:
    """One run date's landed rows of a feed, with ``ingest_date`` set."""
    s = spec.schema if schema is DECLARED else schema
    df = read_jsonl(spark, day_path(raw, run_date, spec.file), s, mode)
    return df.withColumn("ingest_date", F.lit(run_date).cast("date"))


def read_landing(spark: SparkSession, raw: str, spec: FeedSpec, mode: str = "PERMISSIVE") -> DataFrame:
    """Every run date's landed rows of a feed; ``ingest_date`` comes from the
    ``dt=`` folder of each file and ``landed_at`` from the file's
    modification time."""
    df = read_jsonl(spark, f"{raw.rstrip('/')}/dt=*/{spec.file}.json", spec.schema, mode)
    path = F.col("_metadata.file_path")
    return df.select(
        *spec.field_names,
        F.to_date(F.regexp_extract(path, r"/dt=(\d{4}-\d{2}-\d{2})/", 1)).alias("ingest_date"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))


def land_day(df: DataFrame, spec: FeedSpec, raw: str, run_date) -> str:
    """Write one run date's rows of a feed (feed fields only), replacing
    that date's folder."""
    path = day_path(raw, run_date, spec.file)
    rows = df.where(F.col("ingest_date") == F.lit(run_date).cast("date")).select(*spec.field_names)
    rows.write.mode("overwrite").json(path)
    return path


def land_feed(df: DataFrame, spec: FeedSpec, raw: str, run_dates: list[dt.date],
              parallel: int = 8) -> list[str]:
    """Land a feed for each of ``run_dates``, one overwrite job per date,
    ``parallel`` jobs at a time."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(lambda d: land_day(df, spec, raw, d), run_dates))
