"""Deterministic removal of repeated keys.

Feeds resend rows, so each key may land several times, sometimes with
different contents.  The survivor is always a whole input row: the first when
the rows are sorted on the chosen columns ascending, NULLs last.

The survivor is found with a grouped ``min`` over a struct whose fields are
``(c IS NULL, c)`` pairs.  Struct comparison is field by field, so the minimum
is exactly the first row of that sort, and because ``min`` is an aggregate
Spark combines it map-side before the shuffle: a key that carries a third of
all rows is reduced to one row per task before it moves, unlike a window
partitioned by the key, which sends every row of the key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_struct(order: Sequence[str], payload: Sequence[str]) -> Column:
    parts = []
    for i, name in enumerate(order):
        parts.append(F.col(name).isNull().alias(f"n{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    for j, name in enumerate(payload):
        parts.append(F.col(name).alias(f"p{j}"))
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the first when sorted on ``order``.

    ``order`` defaults to every other column in DataFrame order, ascending,
    NULLs last.  A NULL key is one group, as in ``GROUP BY``.  Output columns
    keep the input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_names = list(order) if order is not None else rest
    payload = [c for c in rest if c not in order_names]
    winner = df.groupBy(*keys).agg(F.min(_sort_struct(order_names, payload)).alias("_w"))
    out = {k: F.col(k) for k in keys}
    for i, name in enumerate(order_names):
        out[name] = F.col(f"_w.v{i}")
    for j, name in enumerate(payload):
        out[name] = F.col(f"_w.p{j}")
    return winner.select(*[out[c].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, key: str, date_col: str = "ingest_date",
                   tie_order: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row of its latest ``date_col``, ties
    broken by the first row sorted on ``tie_order`` (default: the other
    columns in order)."""
    rest = [c for c in df.columns if c not in (key, date_col)]
    tie_order = list(tie_order) if tie_order is not None else rest
    ranked = df.where(F.col(key).isNotNull()).withColumn(
        "_age", -F.unix_date(F.col(date_col)))
    out = first_per_key(ranked, [key], ["_age"] + tie_order)
    return out.drop("_age")
