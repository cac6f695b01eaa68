"""Gaps between consecutive events of a key, without gathering a key in one task.

A window ``partitionBy(key).orderBy(time)`` sends every event of a key to one
task, so one key with a third of all events becomes one third of the job.
Instead the events are range-partitioned on (key, time): a hot key's events
are spread over several partitions, each holding one contiguous time range.
Each partition is scanned once in order (Arrow batches, vectorized with
pandas) and reports, per key it holds, the event count, first and last time
and the smallest and largest gap inside it.  The gaps across partition
boundaries come from a window over those per-partition rows, which holds at
most one row per partition for any key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_SCHEMA = ("part int, key string, n long, first_us long, last_us long, "
               "min_gap double, max_gap double")


def _scanner():
    """The per-partition scan, built as a closure so that it is shipped to
    the Python workers by value (they need not import this package)."""
    cols = ["part", "key", "n", "first_us", "last_us", "min_gap", "max_gap"]

    def summaries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.reset_index(drop=True)
        pdf["gap"] = pdf.groupby("key", sort=False)["t"].diff()
        return pdf.groupby("key", sort=False).agg(
            n=("t", "size"), first_us=("t", "min"), last_us=("t", "max"),
            min_gap=("gap", "min"), max_gap=("gap", "max")).reset_index()

    def join(left: dict, right: dict) -> dict:
        # Summaries of two consecutive runs of the same key.
        bridge = float(right["first_us"] - left["last_us"])
        gaps = [g for g in (left["min_gap"], right["min_gap"], bridge) if pd.notna(g)]
        tops = [g for g in (left["max_gap"], right["max_gap"], bridge) if pd.notna(g)]
        return {"key": left["key"], "n": left["n"] + right["n"], "first_us": left["first_us"],
                "last_us": right["last_us"], "min_gap": min(gaps), "max_gap": max(tops)}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            groups = summaries(pdf)
            rows = groups.to_dict("records")
            first, last = rows[0], rows[-1]
            if carry is not None and carry["key"] == first["key"]:
                first = join(carry, first)
                carry = None
            head = [first] if len(rows) > 1 else []
            middle = groups.iloc[1:-1]
            out = pd.DataFrame(([carry] if carry is not None else []) + head)
            out = pd.concat([out, middle], ignore_index=True) if len(middle) else out
            if len(out):
                out.insert(0, "part", part)
                yield out[cols]
            carry = first if len(rows) == 1 else last
        if carry is not None:
            yield pd.DataFrame([{"part": part, **carry}])[cols]

    return scan


def consecutive_gaps(events: DataFrame, key: str, time_us: str, partitions: int) -> DataFrame:
    """Per ``key``: ``n`` events, ``first_us``/``last_us`` and the smallest and
    largest gap between consecutive events (``min_gap``/``max_gap``, NULL
    for a single event), times in microseconds."""
    ranged = (events.select(F.col(key).cast("string").alias("key"), F.col(time_us).alias("t"))
              .repartitionByRange(partitions, "key", "t")
              .sortWithinPartitions("key", "t"))
    parts = ranged.mapInPandas(_scanner(), PART_SCHEMA)
    w = Window.partitionBy("key").orderBy("part")
    parts = parts.withColumn("bridge", (F.col("first_us") - F.lag("last_us").over(w)).cast("double"))
    per = parts.groupBy("key").agg(
        F.sum("n").alias("n"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.least(F.min("min_gap"), F.min("bridge")).alias("min_gap"),
        F.greatest(F.max("max_gap"), F.max("bridge")).alias("max_gap"))
    return per.withColumnRenamed("key", key)
