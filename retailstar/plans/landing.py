"""Landing the feeds as JSON Lines, and running the daily batch from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.plans.batch import run_batch
from retailstar.schemas import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from retailstar.session import scratch_path
from retailstar.sources import landing, tables


class LandingMismatch(AssertionError):
    """The landed files do not read back as the rows that were landed."""


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables of text, numbers and dates hold the same rows equally
    often, in any order.  Only a 128-bit digest of each row is exchanged."""
    def digests(df, sign):
        return df.select(F.unhex(F.md5(F.to_json(F.struct(*one.columns)))).alias("row"), F.lit(sign).alias("n"))
    counts = digests(one, 1).unionByName(digests(other, -1)).groupBy("row").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") != 0).isEmpty()


def land_feeds_jsonl(spark: SparkSession, root: str, raw: str | None = None,
                     run_dates=None) -> DataFrame:
    """Land each feed under its run dates as JSON Lines, read every landed
    date back with the declared schema, check it equals the input rows
    (repeats included) and report the lines written per feed and run date.

    ``run_dates`` limits the dates (re)landed; other dates' files are left
    as they are.
    """
    target = raw if raw is not None else scratch_path(spark, "raw")
    reports = []
    for spec in FEEDS:
        feed = tables.read_feed(spark, root, spec)
        if run_dates is None:
            dates = sorted(r[0] for r in feed.select("ingest_date").distinct().collect())
        else:
            dates = sorted(run_dates)
        landing.land_feed(feed, spec, target, dates)
        back = landing.read_landing(spark, target, spec).where(F.col("ingest_date").isin(dates))
        source = feed.where(F.col("ingest_date").isin(dates)).select(*spec.field_names, "ingest_date")
        back_rows = back.select(*spec.field_names, "ingest_date")
        if not same_rows(source, back_rows):
            raise LandingMismatch(f"{spec.file}: landed files differ from the input rows")
        reports.append(back.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("lines"))
                       .select(F.lit(spec.file).alias("feed"), "ingest_date", "lines"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


LAND_FEEDS_JSONL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.file}' AS feed, ingest_date, count(*) AS lines FROM {s.table} GROUP BY 2" for s in FEEDS)


def run_landing_batch(spark: SparkSession, raw: str, run_date, out: str) -> DataFrame:
    """The daily batch for one run date read from the landing zone: its four
    JSON Lines folders in, the three processed tables out."""
    def read(spec):
        return landing.read_landing_day(spark, raw, spec, run_date)
    return run_batch(spark, read(CUSTOMERS), read(PRODUCTS), read(ORDERS), read(ORDER_ITEMS), out)
