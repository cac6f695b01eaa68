"""Normal forms of free-text columns and byte widths."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c) -> Column:
    """Order status compared by meaning: trimmed, lower case; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def category_key(c) -> Column:
    """Category slug: trimmed, lower case, empty text as NULL."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def state_key(c) -> Column:
    """State code: trimmed, upper case."""
    return F.upper(F.trim(_col(c)))


def utf8_bytes(c) -> Column:
    """Length of a text in UTF-8 bytes, the unit of the warehouse widths."""
    return F.octet_length(_col(c))


def _nfc_udf():
    # Built as a closure so it is shipped to the Python workers by value.
    def nfc(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))
    return pandas_udf(nfc, StringType())


def city_key(c) -> Column:
    """City spelling normal form: NFC, case-folded, outer spaces trimmed and
    inner runs of white space collapsed to one space.

    Spark has no built-in Unicode normalization, so NFC runs in an
    Arrow-batched pandas function; the cheap steps stay in the JVM.  Only
    texts outside ASCII need normalizing, so ASCII values skip Python.
    """
    t = _col(c)
    composed = F.when(t.rlike(r"^[\x00-\x7F]*$"), t).otherwise(_nfc_udf()(t))
    return F.trim(F.regexp_replace(F.lower(composed), r"\s+", " "))
