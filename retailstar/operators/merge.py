"""Conforming staged rows to a warehouse table, validating them, and merging.

``conform`` projects any DataFrame onto a table's columns by name.
``violations`` names the warehouse rules a row breaks: a NULL key, or text
wider than its column allows in UTF-8 bytes.  ``upsert`` and ``insert_new``
are the two merge semantics of the warehouse, written as joins:

* dimensions upsert: a new key inserts the whole row; a known key takes only
  the update columns from the batch, even when NULL, and keeps the rest;
* the fact inserts unseen keys only and never changes a loaded row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions import utf8_bytes
from retailstar.schemas import TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns in declared order and type, matched by name;
    missing columns become typed NULLs and extra columns are dropped."""
    present = set(df.columns)
    cols = []
    for name, typ in spec.columns:
        src = F.col(name) if name in present else F.lit(None)
        cols.append(src.cast(typ).alias(name))
    return df.select(*cols)


def staging_like(spark, spec: TableSpec, view_name: str | None = None) -> DataFrame:
    """An empty table with the target's columns and types, registered as a
    session view when ``view_name`` is given."""
    empty = spark.createDataFrame([], spec.schema)
    if view_name:
        empty.createOrReplaceTempView(view_name)
    return empty


def violations(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for every rule of the table; a condition is
    true when the row breaks that rule."""
    rules = [(spec.key, "null_key", F.col(spec.key).isNull())]
    for name, width in spec.widths.items():
        rules.append((name, "too_wide", F.coalesce(utf8_bytes(name) > width, F.lit(False))))
    return rules


def rejection_reason(spec: TableSpec) -> Column:
    """The first rule a row breaks (``null_key`` or ``too_wide:<column>``), or
    NULL for a valid row."""
    reason = F.lit(None).cast("string")
    for name, rule, broken in reversed(violations(spec)):
        tag = rule if rule == "null_key" else f"{rule}:{name}"
        reason = F.when(broken, F.lit(tag)).otherwise(reason)
    return reason


def upsert(target: DataFrame, source: DataFrame, key: str, update_columns: list[str]) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``: matched keys take the
    update columns from the source (even NULL), unmatched source keys are
    inserted whole, target-only keys stay.  A full outer join, keyed, so it
    shuffles both sides once on the key."""
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in target.columns], F.lit(True).alias("_in_s"))
    j = t.join(s, t[f"t_{key}"] == s[f"s_{key}"], "full")
    out = []
    for c in target.columns:
        if c == key:
            val = F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}"))
        elif c in update_columns:
            val = F.when(F.col("_in_s").isNotNull(), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            val = F.when(F.col("_in_t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(val.alias(c))
    return j.select(*out)


def insert_new(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target``; an anti join that
    reads only the target's key column."""
    return source.join(target.select(key), key, "left_anti")
